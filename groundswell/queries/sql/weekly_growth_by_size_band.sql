SELECT *,
       lag(total_listeners) OVER (PARTITION BY size_band ORDER BY snapshot_date)
           AS previous_total_listeners,
       total_listeners - previous_total_listeners AS listener_delta,
       round(1e4 * listener_delta / nullif(previous_total_listeners, 0))::BIGINT / 100
           AS listener_pct_change
FROM (
    SELECT snapshot_date, size_band, sum(listeners)::BIGINT AS total_listeners,
           count(DISTINCT artist_id) AS artist_count
    FROM listener_growth JOIN artist_base USING (artist_id) GROUP BY ALL)
