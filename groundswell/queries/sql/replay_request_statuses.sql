SELECT make_timestamp(epoch_us(ts))::DATE AS request_date, route, status,
       count(*) AS requests, count(DISTINCT client_key) AS clients
FROM request_statuses
GROUP BY ALL
