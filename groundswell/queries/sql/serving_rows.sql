-- Every row of the eight serving models, with its key and its content.
SELECT 'artist_timeseries' AS model, concat_ws('|', artist_id, snapshot_date) AS row_key,
       to_json(m) AS content
FROM artist_timeseries m
UNION ALL SELECT 'artist_profile', artist_id::VARCHAR, to_json(m) FROM artist_profile m
UNION ALL SELECT 'artist_search_table', artist_id::VARCHAR, to_json(m) FROM artist_search_table m
UNION ALL
SELECT 'artist_neighbours', concat_ws('|', artist_id, similar_artist_id), to_json(m)
FROM artist_neighbours m
UNION ALL
SELECT 'cohort_weekly', concat_ws('|', cohort_type, cohort_key, snapshot_date), to_json(m)
FROM cohort_weekly m
UNION ALL
SELECT 'leaderboards', concat_ws('|', slice_type, slice_key, rank), to_json(m) FROM leaderboards m
UNION ALL SELECT 'genre_overview', genre_id::VARCHAR, to_json(m) FROM genre_overview m
UNION ALL SELECT 'warehouse_health', '', to_json(m) FROM warehouse_health m
