SELECT artist_id, slug, display_name, name_norm, size_band, size_band_sort,
       latest_listeners, listener_percentile, weeks_tracked
FROM artist_base
WHERE is_display_safe
