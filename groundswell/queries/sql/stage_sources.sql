SELECT table_name, column_name, unnest(figures)
FROM (
    SELECT 'artists' AS table_name, {row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
                                     distinct_count: count(DISTINCT COLUMNS(*))}
    FROM (SELECT id AS artist_id, name AS artist_name, mbid, created_at FROM artists)
    UNION ALL BY NAME
    SELECT 'artist_snapshots' AS table_name,
           {row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*))}
    FROM (SELECT * RENAME (id AS snapshot_id) FROM artist_snapshots)
    UNION ALL BY NAME
    SELECT 'weekly_charts' AS table_name,
           {row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*))}
    FROM (SELECT * RENAME (id AS chart_id) FROM weekly_charts)
    UNION ALL BY NAME
    SELECT 'artist_similarities' AS table_name,
           {row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*))}
    FROM (SELECT * RENAME (id AS similarity_id) FROM artist_similarities)
    UNION ALL BY NAME
    SELECT 'genres' AS table_name,
           {row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*))}
    FROM (SELECT * RENAME (id AS genre_id) FROM genres)
    UNION ALL BY NAME
    SELECT 'genre_artists' AS table_name,
           {row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*))}
    FROM (SELECT * RENAME (id AS genre_artist_id) FROM genre_artists))
UNPIVOT (figures FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
