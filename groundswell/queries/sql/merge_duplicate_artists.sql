SELECT s.artist_id,
       (SELECT count(*) - 1 FROM artist_survivors WHERE survivor_id = s.artist_id)
           AS merged_artists,
       (SELECT count(*) FROM artist_snapshots WHERE artist_id = s.artist_id) AS snapshot_rows,
       count(*) FILTER (kind = 'chart') AS chart_rows,
       count(*) FILTER (kind = 'genre') AS genre_rows,
       count(*) FILTER (kind = 'country') AS country_rows,
       count(*) FILTER (kind = 'edge') AS out_edges,
       (SELECT count(*) FROM merged_rows e JOIN artist_survivors t ON t.artist_id = e.target
        WHERE t.survivor_id = s.artist_id) AS in_edges
FROM artist_survivors s LEFT JOIN merged_rows USING (survivor_id)
WHERE s.artist_id = s.survivor_id
GROUP BY s.artist_id
