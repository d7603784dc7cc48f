SELECT * FROM peer_comparisons
WHERE artist_id IN (SELECT artist_id FROM slug_requests WHERE route = 'compare' AND vs = 'similar')
