SELECT request_id, status, artist_id, slug, display_name,
       if(is_display_safe, name_norm, NULL) AS name_norm, size_band, primary_genre, weeks_tracked,
       latest_listeners, total_pct_growth, pct_rank_in_size_band, pct_rank_in_genre,
       if(status = 'ok', weeks_tracked IS NULL OR weeks_tracked < 3, NULL) AS insufficient_data
FROM slug_requests LEFT JOIN artist_profile USING (artist_id)
WHERE route = 'profile'
