SELECT query, result_limit,
       (row_number() OVER (
           PARTITION BY query, result_limit
           ORDER BY name_norm = query DESC, starts_with(name_norm, query) DESC,
                    score DESC, latest_listeners DESC, artist_id))::INT AS rank,
       artist_id, slug, display_name, size_band, latest_listeners, listener_percentile,
       weeks_tracked, score
FROM (SELECT DISTINCT query, result_limit FROM parsed_requests WHERE route = 'search' AND is_valid)
JOIN search_scores USING (query)
WHERE is_hit
QUALIFY rank <= result_limit
