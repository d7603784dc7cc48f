SELECT artist_id, display_name, b.mbid, name_norm, slug, is_display_safe, min_page, global_rank,
       size_band, size_band_sort, listener_percentile,
       coalesce(g.genres, '') AS genres, primary_genre, s.* EXCLUDE (artist_id),
       if(total_pct_growth IS NULL, NULL,
          round(round(1e4 * percent_rank() OVER in_band, 7)) / 1e4) AS pct_rank_in_size_band,
       if(total_pct_growth IS NULL OR primary_genre IS NULL, NULL,
          round(round(1e4 * percent_rank() OVER in_genre, 7)) / 1e4) AS pct_rank_in_genre
FROM artist_base b
JOIN artist_chart_position USING (artist_id)
LEFT JOIN artist_genres g USING (artist_id)
LEFT JOIN profile_growth s USING (artist_id)
WINDOW in_band AS (PARTITION BY size_band, total_pct_growth IS NULL ORDER BY total_pct_growth),
       in_genre AS (PARTITION BY primary_genre, total_pct_growth IS NULL ORDER BY total_pct_growth)
