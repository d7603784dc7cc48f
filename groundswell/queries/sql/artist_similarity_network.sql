SELECT e.artist_id, a.artist_name, a.size_band AS artist_size_band, similar_artist_id,
       similar_name, b.size_band AS similar_artist_size_band, similarity_score,
       if(a.size_band = b.size_band, 'same_band', 'cross_band') AS pair_type
FROM artist_similarities e
JOIN artist_base a ON a.artist_id = e.artist_id
JOIN artist_base b ON b.artist_id = e.similar_artist_id
