SELECT artist_id, weeks_tracked, series_start_date, series_end_date, starting_listeners,
       latest_listeners, listener_delta AS latest_delta, total_pct_growth
FROM profile_growth JOIN artist_timeseries USING (artist_id)
WHERE snapshot_date = series_end_date
