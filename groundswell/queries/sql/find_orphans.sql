SELECT id AS artist_id, name, mbid
FROM artists
WHERE id NOT IN (SELECT t.artist_id FROM tracked_artists t)
