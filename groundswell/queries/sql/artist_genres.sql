SELECT artist_id, string_agg(genre, '|' ORDER BY rank_in_genre, genre) AS genres,
       first(genre ORDER BY rank_in_genre, genre) AS primary_genre
FROM genres g JOIN genre_artists ON genre_id = g.id
GROUP BY artist_id
