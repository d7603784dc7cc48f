SELECT cohort_type, cohort_key, snapshot_date,
       (row_number() OVER (PARTITION BY cohort_type, cohort_key ORDER BY snapshot_date))::INT
           AS week_number,
       count(*) AS artist_count,
       round(quantile_cont(round(100 * listeners_indexed), 0.25)) / 100 AS p25_indexed,
       round(quantile_cont(round(100 * listeners_indexed), 0.5)) / 100 AS median_indexed,
       round(quantile_cont(round(100 * listeners_indexed), 0.75)) / 100 AS p75_indexed,
       round(median(round(100 * listener_pct_change)))::BIGINT / 100 AS median_pct_change
FROM cohort_membership JOIN artist_timeseries USING (artist_id)
GROUP BY cohort_type, cohort_key, snapshot_date HAVING count(*) >= 20
