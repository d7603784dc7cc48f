SELECT 'artist_base' AS model, count(*) AS row_count, count(DISTINCT artist_id) AS artist_count
FROM artist_base
UNION ALL
SELECT 'artist_chart_position', count(*), count(DISTINCT artist_id) FROM artist_chart_position
UNION ALL
SELECT 'listener_growth', count(*), count(DISTINCT artist_id) FROM listener_growth
UNION ALL
SELECT 'artist_growth_summary', count(*), count(DISTINCT artist_id) FROM artist_growth_summary
UNION ALL
SELECT 'weekly_growth_by_size_band', count(*), NULL FROM weekly_growth_by_size_band
UNION ALL
SELECT 'genre_stats', count(*), NULL FROM genre_stats
UNION ALL
SELECT 'genre_growth', count(*), NULL FROM genre_growth
UNION ALL
SELECT 'artist_similarity_network', count(*), count(DISTINCT artist_id)
FROM artist_similarity_network
UNION ALL
SELECT 'artist_timeseries', count(*), count(DISTINCT artist_id) FROM artist_timeseries
UNION ALL
SELECT 'artist_profile', count(*), count(DISTINCT artist_id) FROM artist_profile
UNION ALL
SELECT 'artist_search_table', count(*), count(DISTINCT artist_id) FROM artist_search_table
UNION ALL
SELECT 'artist_neighbours', count(*), count(DISTINCT artist_id) FROM artist_neighbours
UNION ALL
SELECT 'cohort_weekly', count(*), NULL FROM cohort_weekly
UNION ALL
SELECT 'leaderboards', count(*), count(DISTINCT artist_id) FROM leaderboards
UNION ALL
SELECT 'genre_overview', count(*), NULL FROM genre_overview
UNION ALL
SELECT 'warehouse_health', count(*), NULL FROM warehouse_health
