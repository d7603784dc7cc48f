SELECT artist_id, vs, t.snapshot_date, t.week_number, listeners, listeners_indexed,
       artist_count, p25_indexed, median_indexed, p75_indexed,
       round(p75_indexed - p25_indexed, 2) AS band,
       bool_or(median_indexed IS NOT NULL) OVER (PARTITION BY artist_id, vs) AS cohort_available,
       weeks_tracked < 3 AS insufficient_data
FROM (
    SELECT artist_id, weeks_tracked, unnest(['genre', 'size_band']) AS vs,
           unnest([primary_genre, size_band]) AS own_cohort
    FROM artist_profile)
JOIN artist_timeseries t USING (artist_id)
LEFT JOIN cohort_weekly c
    ON cohort_type = vs AND cohort_key = own_cohort AND c.snapshot_date = t.snapshot_date
