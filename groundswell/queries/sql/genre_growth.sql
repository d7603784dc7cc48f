SELECT genre, count(*) AS artist_count,
       round(avg(round(100 * total_pct_growth)))::BIGINT / 100 AS avg_total_pct_growth,
       round(median(round(100 * total_pct_growth)))::BIGINT / 100 AS median_total_pct_growth,
       round(avg(average_listener_pct)::DECIMAL(28, 9), 2)::DOUBLE AS avg_weekly_pct_change,
       round(avg(100 * ending_count)) / 100 AS avg_listeners
FROM genres g JOIN genre_artists ON genre_id = g.id JOIN artist_growth_summary USING (artist_id)
WHERE weeks_tracked >= 6
GROUP BY genre HAVING count(*) >= 50
