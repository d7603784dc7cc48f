SELECT *,
       regexp_replace(q, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS query,
       if(row_limit IS NULL, if(route = 'search', 10, 20),
          try_cast(regexp_extract(row_limit, '^[0-9]+$') AS INT)) AS result_limit,
       coalesce(regexp_full_match(split_part(slug, '-', 1), '[0-9]*[1-9][0-9]*'), false)
           AS has_slug,
       if(has_slug, try_cast(split_part(slug, '-', 1) AS BIGINT), NULL) AS wanted_id,
       coalesce(
           CASE WHEN route = 'search'
                THEN length(query) BETWEEN 2 AND 64 AND result_limit BETWEEN 1 AND 25
                     AND NOT contains(query, '%') AND NOT contains(query, '_')
                WHEN route = 'leaderboards'
                THEN result_limit BETWEEN 1 AND 50
                     AND slice_type IN ('fastest_growing_pct', 'biggest_listener_gain',
                                        'most_listeners')
                     AND coalesce(slice_key, 'all') IN ('all', '<10k', '10k-50k', '50k-100k',
                                                        '100k-250k', '250k-500k', '500k-1M', '1M+')
                WHEN route = 'compare' THEN has_slug AND vs IN ('genre', 'size_band', 'similar')
                WHEN route IN ('profile', 'timeseries', 'similar') THEN has_slug
                ELSE true END, false) AS is_valid
FROM (SELECT DISTINCT * FROM web_requests)
