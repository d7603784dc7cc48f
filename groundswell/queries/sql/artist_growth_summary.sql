SELECT artist_id, b.artist_name, size_band, size_band_sort, min_page, starting_count, ending_count,
       ending_count - starting_count AS total_listener_delta,
       round(1e4 * total_listener_delta / nullif(starting_count, 0))::BIGINT / 100
           AS total_pct_growth,
       average_listener_pct, g.weeks_tracked
FROM (
    SELECT artist_id, first(listeners ORDER BY snapshot_date) AS starting_count,
           last(listeners ORDER BY snapshot_date) AS ending_count,
           avg(listener_pct_change::DECIMAL(18, 2)) AS average_listener_pct,
           count(*) AS weeks_tracked
    FROM listener_growth GROUP BY artist_id) g
JOIN artist_base b USING (artist_id)
JOIN artist_chart_position USING (artist_id)
