SELECT if(is_death, 'dead', 'snapshot') AS change_type, artist_id, run_date AS snapshot_date,
       listeners, playcount
FROM counter_answers r JOIN artists a ON a.id = artist_id
WHERE last_error_code IS DISTINCT FROM 6
  AND NOT EXISTS (FROM counter_answers d
                  WHERE d.is_death AND d.artist_id = r.artist_id AND d.seq < r.seq)
  AND (is_death OR NOT EXISTS (FROM artist_snapshots s
                               WHERE s.artist_id = r.artist_id AND s.snapshot_date = r.run_date))
QUALIFY row_number() OVER (PARTITION BY is_death, artist_id, run_date ORDER BY seq) = 1
