SELECT unnest(['fastest_growing_pct', 'biggest_listener_gain', 'most_listeners']) AS slice_type,
       slice_key, artist_id,
       unnest([total_pct_growth, total_listener_delta, latest_listeners]) AS metric_value
FROM (SELECT *, unnest(['all', size_band]) AS slice_key FROM artist_profile)
WHERE is_display_safe AND total_pct_growth IS NOT NULL AND starting_listeners >= 1000
  AND weeks_tracked = (SELECT max(weeks_tracked) FROM artist_profile)
