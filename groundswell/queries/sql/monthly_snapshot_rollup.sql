SELECT *,
       listeners - lag(listeners) OVER (PARTITION BY artist_id ORDER BY month_start)
           AS listener_delta,
       round(1e4 * listener_delta / nullif(listeners - listener_delta, 0))::BIGINT / 100
           AS listener_pct_change
FROM (
    SELECT artist_id, date_trunc('month', snapshot_date)::DATE AS month_start,
           count(*) AS snapshots, max(snapshot_date) AS last_snapshot_date,
           last(listeners ORDER BY snapshot_date) AS listeners,
           last(playcount ORDER BY snapshot_date) AS playcount
    FROM artist_snapshots GROUP BY ALL)
