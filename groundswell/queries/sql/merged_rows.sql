-- The chart, genre, country and edge rows that a merge of duplicates keeps.
SELECT kind, id, survivor_id, target
FROM (
    SELECT 'chart' AS kind, id, artist_id, concat_ws(' ', page, rank, snapshot_date) AS rest,
           NULL::BIGINT AS target
    FROM weekly_charts
    UNION ALL SELECT 'genre', id, artist_id, genre_id::VARCHAR, NULL FROM genre_artists
    UNION ALL SELECT 'country', id, artist_id, country_id::VARCHAR, NULL FROM country_artists
    UNION ALL
    SELECT 'edge', id, artist_id, similar_name, similar_artist_id FROM artist_similarities)
JOIN artist_survivors USING (artist_id)
QUALIFY artist_id = survivor_id
     OR row_number() OVER (PARTITION BY kind, survivor_id, rest
                           ORDER BY artist_id <> survivor_id, id) = 1
