SELECT genre_id, genre, s.artist_count, s.avg_listeners, avg_plays_per_listener,
       small_count, large_count, avg_total_pct_growth, median_total_pct_growth,
       avg_weekly_pct_change AS growth_avg_weekly_pct_change
FROM genre_stats s LEFT JOIN genre_growth USING (genre)
