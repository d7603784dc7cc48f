SELECT r.*, client_key,
       CASE WHEN NOT allowed THEN 429
            WHEN NOT is_valid THEN 400
            WHEN route IN ('search', 'leaderboards', 'genres', 'stats') THEN 200
            WHEN route IN ('profile', 'timeseries', 'similar', 'compare')
                 AND artist_id IS NOT NULL THEN 200
            ELSE 404 END AS status
FROM parsed_requests r
JOIN request_quota_audit USING (request_id)
LEFT JOIN artist_base ON artist_id = wanted_id
