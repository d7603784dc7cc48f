SELECT artist_id, snapshot_date, week_number, listeners, listeners_indexed,
       artist_count, p25_indexed, median_indexed, p75_indexed,
       round(p75_indexed - p25_indexed, 2) AS band,
       bool_or(median_indexed IS NOT NULL) OVER (PARTITION BY artist_id) AS cohort_available,
       max(week_number) OVER (PARTITION BY artist_id) < 3 AS insufficient_data
FROM artist_timeseries
LEFT JOIN (
    SELECT n.artist_id, snapshot_date, count(*) AS artist_count,
           round(quantile_cont(round(100 * listeners_indexed), 0.25)) / 100 AS p25_indexed,
           round(quantile_cont(round(100 * listeners_indexed), 0.5)) / 100 AS median_indexed,
           round(quantile_cont(round(100 * listeners_indexed), 0.75)) / 100 AS p75_indexed
    FROM artist_neighbours n JOIN artist_timeseries t ON t.artist_id = similar_artist_id
    GROUP BY ALL) USING (artist_id, snapshot_date)
