WITH stored AS (
    SELECT 'artists' AS table_name, NULL AS kind, id, id AS artist_id, NULL::BIGINT AS target,
           NULL AS place
    FROM artists
    UNION ALL SELECT 'artist_snapshots', NULL, id, artist_id, NULL, NULL FROM artist_snapshots
    UNION ALL
    SELECT 'weekly_charts', 'chart', id, artist_id, NULL, concat_ws(' ', page, rank, snapshot_date)
    FROM weekly_charts
    UNION ALL SELECT 'genre_artists', 'genre', id, artist_id, NULL, NULL FROM genre_artists
    UNION ALL SELECT 'country_artists', 'country', id, artist_id, NULL, NULL FROM country_artists
    UNION ALL
    SELECT 'artist_similarities', 'edge', id, artist_id, similar_artist_id, NULL
    FROM artist_similarities),
merged AS (
    SELECT r.*, own.survivor_id AS final_artist, other.survivor_id AS final_target,
           r.artist_id = own.survivor_id OR m.id IS NOT NULL AS is_kept
    FROM stored r
    JOIN artist_survivors own USING (artist_id)
    LEFT JOIN artist_survivors other ON other.artist_id = r.target
    LEFT JOIN merged_rows m ON m.kind = r.kind AND m.id = r.id),
followed AS (
    SELECT final_artist AS id
    FROM merged
    WHERE is_kept AND table_name NOT IN ('artists', 'artist_similarities')),
judged AS (
    SELECT *,
           CASE WHEN NOT is_kept THEN 'merge_duplicate_artists'
                WHEN place IS NOT NULL
                     AND id > min(id) OVER (PARTITION BY is_kept, final_artist, place)
                    THEN 'dedupe_weekly_charts'
                WHEN final_artist NOT IN (SELECT id FROM followed)
                     OR final_target NOT IN (SELECT id FROM followed)
                    THEN 'prune_orphan_artists'
           END AS deleted_by
    FROM merged)
SELECT table_name, id AS row_id, deleted_by,
       if(deleted_by IS NULL, final_artist, NULL) AS artist_id,
       if(deleted_by IS NULL, final_target, NULL) AS similar_artist_id
FROM judged j
WHERE deleted_by IS NOT NULL OR j.artist_id <> final_artist OR target <> final_target
