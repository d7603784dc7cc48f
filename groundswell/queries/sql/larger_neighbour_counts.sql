SELECT a.artist_id, count(*) FILTER (b.size_band_sort > a.size_band_sort) AS larger_neighbours
FROM artist_base a
LEFT JOIN symmetrize_edges e ON e.artist_id = a.artist_id
LEFT JOIN artist_base b ON b.artist_id = e.similar_artist_id
GROUP BY a.artist_id
