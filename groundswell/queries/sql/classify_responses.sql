SELECT max(seq) AS seq, method, run_date, artist_id, lookup, subject, page,
       arg_max(outcome, seq) AS outcome, count(*) AS attempts
FROM response_outcomes
GROUP BY method, run_date, artist_id, lookup, subject, page
