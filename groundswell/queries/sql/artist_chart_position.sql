SELECT a.id AS artist_id, name AS artist_name, mbid, min(page) AS min_page,
       min((page::BIGINT - 1) * 5 + rank) AS global_rank
FROM artists a LEFT JOIN weekly_charts c ON c.artist_id = a.id
GROUP BY ALL
