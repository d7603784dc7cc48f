SELECT min_weeks, start_quintile AS listener_quintile, count(*) AS artists,
       min(starting_listeners) AS band_min, max(starting_listeners) AS band_max,
       round(avg(growth)::DECIMAL(28, 9), 2)::DOUBLE AS avg_pct_growth,
       round(median(growth)::DECIMAL(28, 9), 2)::DOUBLE AS median_pct_growth,
       round(quantile_cont(growth, 0.9)::DECIMAL(28, 9), 2)::DOUBLE AS p90_pct_growth
FROM artist_quintiles
GROUP BY ALL
