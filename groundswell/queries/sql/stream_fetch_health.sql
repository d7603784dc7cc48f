SELECT method, to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS hour_start,
       count(*) AS attempts,
       count(*) FILTER (outcome = 'ok') AS ok,
       count(*) FILTER (outcome = 'not_found') AS not_found,
       count(*) FILTER (outcome = 'transient') AS transient,
       count(*) FILTER (outcome = 'fatal') AS fatal,
       count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (http_status = 429 OR try_cast((doc -> 'error')::TEXT AS DOUBLE) = 29)
           AS throttled
FROM response_outcomes
GROUP BY ALL
