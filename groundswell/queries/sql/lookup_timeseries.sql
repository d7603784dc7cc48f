SELECT DISTINCT requested_slug, status, artist_id, coalesce(week_number, 0) AS week_number,
       t.* EXCLUDE (artist_id, week_number)
FROM slug_requests LEFT JOIN artist_timeseries t USING (artist_id)
WHERE route = 'timeseries'
