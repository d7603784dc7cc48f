SELECT cohort_type, cohort_key, count(*) AS artists,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM (
    SELECT *, (rank() OVER by_size + count(*) OVER by_size) / 2 AS x,
           (rank() OVER by_growth + count(*) OVER by_growth) / 2 AS y
    FROM (
        SELECT *, unnest(['all', 'genre']) AS cohort_type,
               unnest(['all', primary_genre]) AS cohort_key
        FROM artist_profile)
    WHERE weeks_tracked >= 6 AND total_pct_growth IS NOT NULL AND cohort_key IS NOT NULL
    WINDOW by_size AS (PARTITION BY cohort_type, cohort_key ORDER BY starting_listeners),
           by_growth AS (PARTITION BY cohort_type, cohort_key ORDER BY total_pct_growth))
GROUP BY cohort_type, cohort_key HAVING count(*) >= 20
