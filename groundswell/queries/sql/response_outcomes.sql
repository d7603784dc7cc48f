SELECT *,
       CASE WHEN http_status IS NULL OR http_status IN (429, 500, 502, 503, 504) THEN 'transient'
            WHEN http_status >= 400 OR json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'fatal'
            WHEN try_cast((doc -> 'error')::TEXT AS DOUBLE) = 6 THEN 'not_found'
            WHEN try_cast((doc -> 'error')::TEXT AS DOUBLE) IN (8, 11, 16, 29) THEN 'transient'
            WHEN (doc ->> 'error') IS NOT NULL THEN 'fatal'
            ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS doc FROM api_responses)
