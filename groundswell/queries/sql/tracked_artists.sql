SELECT * FROM (
    SELECT id AS artist_id, name, mbid,
           id IN (SELECT c.artist_id FROM weekly_charts c) AS in_chart,
           id IN (SELECT g.artist_id FROM genre_artists g) AS in_genre,
           id IN (SELECT c.artist_id FROM country_artists c) AS in_country,
           id IN (SELECT s.artist_id FROM artist_snapshots s) AS has_snapshot
    FROM artists)
WHERE in_chart OR in_genre OR in_country OR has_snapshot
