SELECT artist_id, name, t.mbid, global_rank,
       row_number() OVER (ORDER BY global_rank NULLS LAST, artist_id) AS fetch_order
FROM tracked_artists t JOIN artist_chart_position USING (artist_id)
WHERE artist_id NOT IN (SELECT artist_id FROM artist_similarities)
