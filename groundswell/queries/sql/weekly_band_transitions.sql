SELECT snapshot_date, labels[earlier] AS from_band, labels[band] AS to_band,
       if(band > earlier, 'up', 'down') AS direction, count(*) AS artists
FROM (
    SELECT *, lag(band) OVER (PARTITION BY artist_id ORDER BY snapshot_date) AS earlier
    FROM (
        SELECT *,
               ['<10k', '10k-50k', '50k-100k', '100k-250k', '250k-500k', '500k-1M', '1M+'] AS labels,
               1 + len([n FOR n IN [10, 50, 100, 250, 500, 1000] IF listeners >= 1000 * n]) AS band
        FROM artist_snapshots))
WHERE band <> earlier
GROUP BY ALL
