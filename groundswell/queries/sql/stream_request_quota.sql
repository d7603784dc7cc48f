SELECT client_key, count(*) AS requests, count(*) FILTER (NOT allowed) AS denied,
       max(hits) AS peak_hits, min(ts) FILTER (NOT allowed) AS first_denied_at,
       max(ts) FILTER (NOT allowed) AS last_denied_at
FROM request_quota_audit
GROUP BY client_key HAVING denied > 0
