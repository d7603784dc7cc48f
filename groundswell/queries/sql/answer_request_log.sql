SELECT request_id, route, client_key, status,
       if(status = 200, coalesce(answer_size, 0), NULL) AS result_rows,
       if(status = 200 AND route = 'search', coalesce(flagged, false), NULL) AS found,
       if(status = 200 AND route = 'compare', coalesce(flagged, false), NULL) AS cohort_available,
       if(status = 200 AND route IN ('search', 'similar', 'leaderboards'), coalesce(ids, ''), NULL)
           AS listed_ids
FROM request_statuses
LEFT JOIN (
    SELECT request_id, count(*) AS answer_size, bool_or(flag) AS flagged,
           string_agg(listed_id, ',' ORDER BY rank) AS ids
    FROM answer_rows WHERE rank > 0 GROUP BY ALL) USING (request_id)
