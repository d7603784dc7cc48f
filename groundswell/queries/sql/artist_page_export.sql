SELECT artist_id, slug, display_name, coalesce(weeks_tracked, 0) AS series_points,
       (SELECT count(*) FROM artist_neighbours WHERE artist_id = p.artist_id) AS neighbours,
       (SELECT slug FROM artist_neighbours WHERE artist_id = p.artist_id AND rank = 1)
           AS closest_slug,
       series_points < 3 AS insufficient_data,
       artist_id IN (SELECT artist_id FROM cohort_comparisons
                     WHERE vs = 'genre' AND cohort_available) AS genre_available,
       artist_id IN (SELECT artist_id FROM cohort_comparisons
                     WHERE vs = 'size_band' AND cohort_available) AS band_available,
       artist_id IN (SELECT artist_id FROM peer_comparisons WHERE cohort_available)
           AS peers_available
FROM artist_profile p
