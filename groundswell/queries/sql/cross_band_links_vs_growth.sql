SELECT size_band, larger_neighbours, count(*) AS artists,
       avg(total_pct_growth) AS avg_pct_growth, median(total_pct_growth) AS median_pct_growth
FROM artist_profile JOIN larger_neighbour_counts USING (artist_id)
WHERE size_band_sort <= 4 AND weeks_tracked >= 6 AND total_pct_growth IS NOT NULL
GROUP BY ALL
