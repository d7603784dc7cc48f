SELECT artist_id, min(snapshot_date) AS first_snapshot_date,
       max(snapshot_date) AS latest_snapshot_date,
       count(DISTINCT snapshot_date) AS weeks_tracked,
       first(listeners ORDER BY snapshot_date) AS starting_listeners,
       last(listeners ORDER BY snapshot_date) AS latest_listeners,
       last(playcount ORDER BY snapshot_date) AS latest_playcount
FROM artist_snapshots
GROUP BY artist_id
