SELECT artist_id, name AS artist_name, display_name, mbid, name_norm, slug,
       e.* EXCLUDE (artist_id, band),
       ['<10k', '10k-50k', '50k-100k', '100k-250k', '250k-500k', '500k-1M', '1M+'][band]
           AS size_band,
       band::INT AS size_band_sort, is_display_safe,
       round(1e4 * (rank() OVER (ORDER BY latest_listeners) - 1)
             / greatest(count(*) OVER () - 1, 1)) / 1e4 AS listener_percentile
FROM (
    SELECT *, 1 + len([bound FOR bound IN [10000, 50000, 100000, 250000, 500000, 1000000]
                       IF bound <= starting_listeners]) AS band
    FROM series_endpoints) e
JOIN artist_names USING (artist_id)
JOIN artists ON id = artist_id
