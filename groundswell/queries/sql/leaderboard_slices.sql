SELECT slice_type, slice_key, result_limit, coalesce(rank, 0) AS rank,
       metric_value, artist_id, slug, display_name, requests
FROM (
    SELECT slice_type, coalesce(slice_key, 'all') AS slice_key, result_limit, count(*) AS requests
    FROM parsed_requests WHERE route = 'leaderboards' AND is_valid GROUP BY ALL)
LEFT JOIN leaderboards b USING (slice_type, slice_key)
WHERE b.rank IS NULL OR b.rank <= result_limit
