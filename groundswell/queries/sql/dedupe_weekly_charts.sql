SELECT *, count(*) OVER same_place AS copies
FROM weekly_charts
WINDOW same_place AS (PARTITION BY artist_id, page, rank, snapshot_date)
QUALIFY id = min(id) OVER same_place
