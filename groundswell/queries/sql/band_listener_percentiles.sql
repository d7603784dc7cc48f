SELECT size_band,
       quantile_cont(latest_listeners, 0.25) AS p25_listeners,
       quantile_cont(latest_listeners, 0.5) AS median_listeners,
       quantile_cont(latest_listeners, 0.75) AS p75_listeners,
       quantile_cont(latest_listeners, 0.9) AS p90_listeners
FROM artist_base
GROUP BY size_band
