SELECT artist_id, a.name, a.mbid, DATE '2026-08-30' AS snapshot_date
FROM tracked_artists JOIN artists a ON id = artist_id
WHERE last_error_code IS DISTINCT FROM 6
  AND id NOT IN (SELECT artist_id FROM artist_snapshots s WHERE s.snapshot_date = '2026-08-30')
