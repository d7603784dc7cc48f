SELECT w.artist_id, snapshot_date, listeners, playcount,
       CASE WHEN is_death THEN 6 WHEN seq IS NULL THEN -1 END AS error_code
FROM snapshot_worklist w
LEFT JOIN counter_answers a ON a.artist_id = w.artist_id AND run_date = snapshot_date
QUALIFY row_number() OVER (PARTITION BY w.artist_id ORDER BY seq) = 1
