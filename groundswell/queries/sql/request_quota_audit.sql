SELECT *,
       count(*) OVER (PARTITION BY client_key ORDER BY epoch_us(ts)
                      RANGE BETWEEN 59999999 PRECEDING AND 1 PRECEDING)
       + row_number() OVER (PARTITION BY client_key, ts ORDER BY request_id) AS hits,
       hits <= 30 AS allowed, greatest(30 - hits, 0)::INT AS remaining
FROM (
    SELECT DISTINCT request_id,
           sha256('demo-salt:' || if(
               forwarded_for <> '',
               regexp_replace(split_part(forwarded_for, ',', 1),
                              '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
               coalesce(real_ip, 'unknown'))) AS client_key,
           ts
    FROM web_requests)
