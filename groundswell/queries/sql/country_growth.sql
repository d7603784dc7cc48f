SELECT country, count(*) AS artist_count, count(*) FILTER (listings = 1) AS exclusive_count,
       round(avg(round(100 * total_pct_growth)))::BIGINT / 100 AS avg_total_pct_growth,
       round(median(round(100 * total_pct_growth)))::BIGINT / 100 AS median_total_pct_growth,
       round(quantile_cont(total_pct_growth, 0.9)::DECIMAL(28, 6), 2)::DOUBLE
           AS p90_total_pct_growth
FROM (SELECT *, count(*) OVER (PARTITION BY artist_id) AS listings FROM country_artists)
JOIN countries c ON c.id = country_id
JOIN artist_growth_summary USING (artist_id)
WHERE weeks_tracked >= 6
GROUP BY country
