SELECT subject AS country, name_key, stored_artist_id, c.id IS NULL AS new_country,
       list_rank AS rank_in_country, run_date AS fetched_at
FROM accepted_mentions LEFT JOIN countries c ON c.country = subject
WHERE load_name = 'country'
  AND NOT EXISTS (FROM country_artists WHERE country_id = c.id AND artist_id = stored_artist_id)
QUALIFY row_number() OVER (PARTITION BY subject, name_key ORDER BY seq, position) = 1
