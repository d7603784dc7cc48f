SELECT start_quintile, latest_quintile, count(*) AS artists, median(growth) AS median_pct_growth
FROM artist_quintiles
WHERE min_weeks = 6
GROUP BY ALL
