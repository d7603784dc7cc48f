SELECT measure, 'all' AS measure_key, total
FROM (
    SELECT count(*) AS artists, count(*) FILTER (NOT charted) AS never_charted,
           count(*) FILTER (tagged) AS with_genre, count(*) FILTER (source) AS with_outgoing_edges,
           count(*) FILTER (target AND NOT (charted OR tagged OR source)) AS only_edge_target
    FROM (
        SELECT id IN (SELECT artist_id FROM weekly_charts) AS charted,
               id IN (SELECT artist_id FROM genre_artists) AS tagged,
               id IN (SELECT artist_id FROM artist_similarities) AS source,
               id IN (SELECT similar_artist_id FROM artist_similarities) AS target
        FROM artists))
UNPIVOT (total FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'chart_rows', snapshot_date::VARCHAR, count(*) FROM weekly_charts GROUP BY ALL
UNION ALL
SELECT 'snapshot_rows', snapshot_date::VARCHAR, count(*) FROM artist_snapshots GROUP BY ALL
