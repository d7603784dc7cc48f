SELECT artist_id, peak_date, peak_pace, median_pace, paces[-1] AS last_pace,
       CASE WHEN 0 < paces[-4] AND paces[-4] < paces[-3] AND paces[-3] < paces[-2]
                 AND paces[-2] < paces[-1] THEN 'accelerating'
            WHEN peak_pace > 5 * greatest(median_pace, 1) AND peak_pace > 2 * last_pace THEN 'spike'
            ELSE 'steady' END AS pattern
FROM (
    SELECT artist_id, first(snapshot_date ORDER BY pace DESC, snapshot_date) AS peak_date,
           max(pace) AS peak_pace, median(pace) AS median_pace,
           list(pace ORDER BY snapshot_date) AS paces
    FROM (
        SELECT b.artist_id, b.snapshot_date,
               7 * b.listener_delta / (b.snapshot_date - a.snapshot_date) AS pace
        FROM artist_timeseries a
        JOIN artist_timeseries b ON b.artist_id = a.artist_id AND b.week_number = a.week_number + 1)
    GROUP BY artist_id HAVING count(*) >= 5)
