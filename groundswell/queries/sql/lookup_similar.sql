SELECT DISTINCT requested_slug, status, artist_id, coalesce(rank, 0) AS rank,
       n.* EXCLUDE (artist_id, rank)
FROM slug_requests LEFT JOIN artist_neighbours n USING (artist_id)
WHERE route = 'similar'
