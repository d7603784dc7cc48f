SELECT request_id, route, vs, coalesce(r.slug, '') AS requested_slug, artist_id,
       CASE WHEN NOT has_slug THEN 'invalid' WHEN artist_id IS NULL THEN 'not_found'
            ELSE 'ok' END AS status
FROM parsed_requests r LEFT JOIN artist_base ON artist_id = wanted_id
