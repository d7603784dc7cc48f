SELECT size_band,
       round(quantile_cont(ratio, 0.25)::DECIMAL(28, 9), 2)::DOUBLE AS p25_ratio,
       round(quantile_cont(ratio, 0.5)::DECIMAL(28, 9), 2)::DOUBLE AS median_ratio,
       round(quantile_cont(ratio, 0.75)::DECIMAL(28, 9), 2)::DOUBLE AS p75_ratio
FROM (SELECT size_band, latest_playcount / nullif(latest_listeners, 0) AS ratio FROM artist_base)
GROUP BY size_band
