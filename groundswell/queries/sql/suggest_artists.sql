SELECT query, coalesce(rank, 0)::INT AS rank, artist_id, slug, display_name, latest_listeners,
       requests
FROM (SELECT query, count(*) AS requests FROM parsed_requests
      WHERE route = 'search' AND is_valid GROUP BY query)
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY query
                                 ORDER BY score DESC, latest_listeners DESC, artist_id) AS rank
    FROM search_scores WHERE score >= 0.15 QUALIFY rank <= 5) USING (query)
WHERE query NOT IN (SELECT query FROM search_scores WHERE is_hit)
