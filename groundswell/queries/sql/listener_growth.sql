SELECT artist_id, snapshot_date, listeners,
       lag(listeners) OVER (PARTITION BY artist_id ORDER BY snapshot_date) AS previous_listeners,
       listeners - previous_listeners AS listener_delta,
       round(1e4 * listener_delta / nullif(previous_listeners, 0))::BIGINT / 100
           AS listener_pct_change
FROM artist_snapshots
WHERE snapshot_date > (SELECT min(snapshot_date) FROM artist_snapshots)
