SELECT 'list' AS status, '' AS requested, * FROM genres_by_audience
WHERE EXISTS (FROM web_requests r WHERE route = 'genres' AND r.genre IS NULL)
UNION ALL
SELECT if(genre_id IS NULL, 'not_found', 'ok'), r.genre, g.* REPLACE (coalesce(rank, 0) AS rank)
FROM web_requests r LEFT JOIN genres_by_audience g ON lower(g.genre) = lower(r.genre)
WHERE route = 'genres' AND r.genre IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.genre ORDER BY g.rank) = 1
