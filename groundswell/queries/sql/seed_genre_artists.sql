SELECT subject AS genre, name_key, stored_artist_id, g.id IS NULL AS new_genre,
       list_rank AS rank_in_genre, run_date AS fetched_at
FROM accepted_mentions LEFT JOIN genres g ON g.genre = subject
WHERE load_name = 'genre'
  AND NOT EXISTS (FROM genre_artists WHERE genre_id = g.id AND artist_id = stored_artist_id)
QUALIFY row_number() OVER (PARTITION BY subject, name_key ORDER BY seq, position) = 1
