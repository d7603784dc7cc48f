SELECT method, run_date, artist_id,
       if(m.outcome IN ('ok', 'transient', 'fatal'), 'mbid', 'name') AS lookup,
       if(m.outcome IN ('ok', 'transient', 'fatal'), m.seq, n.seq) AS seq,
       coalesce(nullif(m.outcome, 'not_found'), n.outcome, 'transient') AS outcome,
       coalesce(m.outcome = 'not_found', false) AS fell_back
FROM (SELECT * FROM classify_responses WHERE lookup = 'mbid') m
FULL JOIN (SELECT * FROM classify_responses WHERE lookup = 'name') n
    USING (method, run_date, artist_id)
WHERE method IN ('artist.getInfo', 'artist.getSimilar') AND artist_id IS NOT NULL
