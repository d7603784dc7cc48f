SELECT artist_id, count(*) AS weeks_tracked,
       min(snapshot_date) AS series_start_date, max(snapshot_date) AS series_end_date,
       first(listeners ORDER BY snapshot_date) AS starting_listeners,
       last(listeners ORDER BY snapshot_date) AS latest_listeners,
       last(playcount ORDER BY snapshot_date) AS latest_playcount,
       latest_listeners - starting_listeners AS total_listener_delta,
       if(weeks_tracked > 1,
          round(1e4 * total_listener_delta / nullif(starting_listeners, 0))::BIGINT / 100,
          NULL) AS total_pct_growth,
       round(avg(round(100 * listener_pct_change)))::BIGINT / 100 AS avg_weekly_pct_change
FROM artist_timeseries
GROUP BY artist_id
