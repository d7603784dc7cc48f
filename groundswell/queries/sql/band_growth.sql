SELECT size_band, size_band_sort, count(*) AS artist_count,
       round(avg(round(100 * total_pct_growth)))::BIGINT / 100 AS avg_pct_growth,
       round(median(round(100 * total_pct_growth)))::BIGINT / 100 AS median_pct_growth,
       round(quantile_cont(total_pct_growth, 0.9)::DECIMAL(28, 6), 2)::DOUBLE AS p90_pct_growth
FROM artist_growth_summary
WHERE weeks_tracked >= 6
GROUP BY ALL
