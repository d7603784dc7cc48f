-- Each valid query with the artists that score at least 0.15 or that start with it.
SELECT query, a.*, score, score >= 0.3 OR starts_with(name_norm, query) AS is_hit
FROM (
    SELECT query, name_norm, max(score) AS score
    FROM (
        SELECT x.phrase AS query, y.phrase AS name_norm,
               shared / (x.trigrams + y.trigrams - shared) AS score
        FROM (
            SELECT x.phrase_id AS typed, y.phrase_id AS spelled, count(*) AS shared
            FROM text_trigrams x JOIN text_trigrams y USING (trigram)
            WHERE x.is_query AND NOT y.is_query GROUP BY ALL)
        JOIN (SELECT DISTINCT * EXCLUDE (trigram) FROM text_trigrams) x ON x.phrase_id = typed
        JOIN (SELECT DISTINCT * EXCLUDE (trigram) FROM text_trigrams) y ON y.phrase_id = spelled
        WHERE score >= 0.15 OR starts_with(name_norm, query)
        UNION ALL
        SELECT query, name_norm, 0
        FROM (SELECT DISTINCT query FROM parsed_requests WHERE route = 'search' AND is_valid)
        JOIN artist_search_table ON starts_with(name_norm, query))
    GROUP BY ALL)
JOIN artist_search_table a USING (name_norm)
