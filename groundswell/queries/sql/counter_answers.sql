-- Readings and death notices.
SELECT seq, artist_id, run_date, received_at, outcome = 'not_found' AS is_death,
       if(is_death, NULL, try_cast(doc ->> '$.artist.stats.listeners' AS BIGINT)) AS listeners,
       if(is_death, NULL, try_cast(doc ->> '$.artist.stats.playcount' AS BIGINT)) AS playcount
FROM response_outcomes
WHERE method = 'artist.getInfo'
  AND (outcome = 'not_found' AND lookup = 'name'
       OR outcome = 'ok' AND regexp_full_match(doc ->> '$.artist.stats.listeners', '[0-9]{1,18}')
                         AND regexp_full_match(doc ->> '$.artist.stats.playcount', '[0-9]{1,18}'))
