SELECT (row_number() OVER (ORDER BY total_pct_growth DESC, artist_id))::INT AS rank,
       artist_id, artist_name, min_page,
       starting_count AS listeners_start, ending_count AS listeners_latest,
       total_listener_delta, total_pct_growth,
       round(average_listener_pct::DECIMAL(28, 9), 2)::DOUBLE AS avg_weekly_pct_change,
       weeks_tracked
FROM artist_growth_summary
WHERE size_band_sort <= 4 AND weeks_tracked >= 6 AND starting_count > 5000
QUALIFY rank <= 25
