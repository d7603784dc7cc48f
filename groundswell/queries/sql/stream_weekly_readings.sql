SELECT artist_id, snapshot_date, listeners, playcount, received_at,
       count(*) OVER (PARTITION BY artist_id, snapshot_date) AS readings
FROM (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS utc_day,
           utc_day - dayofweek(utc_day)::INT AS snapshot_date
    FROM counter_answers WHERE NOT is_death AND artist_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY artist_id, snapshot_date ORDER BY received_at, seq) = 1
