SELECT * FROM artist_similarities e
WHERE NOT EXISTS (FROM find_orphans o WHERE o.artist_id = e.artist_id)
  AND NOT EXISTS (FROM find_orphans o WHERE o.artist_id = e.similar_artist_id)
