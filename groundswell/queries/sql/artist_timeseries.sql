SELECT artist_id, snapshot_date, (row_number() OVER by_date)::INT AS week_number,
       listeners, playcount, listeners - lag(listeners) OVER by_date AS listener_delta,
       round(1e4 * listener_delta / nullif(listeners - listener_delta, 0))::BIGINT / 100
           AS listener_pct_change,
       round(1e4 * listeners / nullif(first(listeners) OVER by_date, 0)) / 100 AS listeners_indexed
FROM artist_snapshots
WHERE snapshot_date >= DATE '2026-05-10'
WINDOW by_date AS (PARTITION BY artist_id ORDER BY snapshot_date)
