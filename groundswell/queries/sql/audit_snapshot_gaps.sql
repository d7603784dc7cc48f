SELECT artist_id, max(run) - min(run) + 1 - count(*) AS missed_dates,
       coalesce(max(gap), 0) AS longest_gap,
       (SELECT count(DISTINCT snapshot_date) FROM artist_snapshots) - max(run) AS dates_behind,
       count(*) FILTER (listener_fall > 0) AS listener_drops,
       count(*) FILTER (playcount_fall > 0) AS playcount_drops,
       greatest(max(listener_fall), 0) AS largest_listener_drop
FROM (
    SELECT artist_id, run, run - lag(run) OVER by_date - 1 AS gap,
           lag(listeners) OVER by_date - listeners AS listener_fall,
           lag(playcount) OVER by_date - playcount AS playcount_fall
    FROM (SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS run FROM artist_snapshots)
    WINDOW by_date AS (PARTITION BY artist_id ORDER BY snapshot_date))
GROUP BY artist_id
HAVING missed_dates > 0 OR listener_drops > 0 OR playcount_drops > 0
    OR max(run) < (SELECT count(DISTINCT snapshot_date) FROM artist_snapshots)
