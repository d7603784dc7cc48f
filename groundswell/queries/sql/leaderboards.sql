SELECT slice_type, slice_key,
       (row_number() OVER (PARTITION BY slice_type, slice_key
                           ORDER BY metric_value DESC, artist_id))::INT AS rank,
       metric_value, artist_id, slug, display_name, size_band, primary_genre,
       latest_listeners, total_listener_delta, total_pct_growth, weeks_tracked
FROM leaderboard_scopes JOIN artist_profile USING (artist_id)
QUALIFY rank <= 50
