SELECT DISTINCT name_key, page, position AS rank, run_date AS snapshot_date, stored_artist_id
FROM accepted_mentions m
WHERE load_name = 'chart'
  AND NOT EXISTS (FROM weekly_charts c
                  WHERE c.artist_id = stored_artist_id AND c.page = m.page
                    AND c.rank = position AND c.snapshot_date = run_date)
