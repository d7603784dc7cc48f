SELECT *, 1e2 * (latest_listeners - starting_listeners) / starting_listeners AS growth,
       (ntile(5) OVER (PARTITION BY min_weeks ORDER BY starting_listeners, artist_id))::INT
           AS start_quintile,
       (ntile(5) OVER (PARTITION BY min_weeks ORDER BY latest_listeners, artist_id))::INT
           AS latest_quintile
FROM (SELECT *, unnest([1, 6]) AS min_weeks FROM profile_growth)
WHERE weeks_tracked >= min_weeks AND starting_listeners > 0
