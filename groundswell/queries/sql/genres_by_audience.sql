SELECT (row_number() OVER (ORDER BY avg_listeners DESC, genre_id))::INT AS rank,
       genre_id, genre, artist_count, avg_listeners, median_total_pct_growth
FROM genre_overview
