SELECT CASE WHEN min_page > 1750 THEN '1751+' WHEN min_page > 1250 THEN '1251-1750'
            WHEN min_page > 750 THEN '751-1250' WHEN min_page > 250 THEN '251-750'
            WHEN min_page IS NOT NULL THEN '1-250' ELSE 'unranked' END AS depth,
       count(*) AS artists,
       count(*) FILTER (artist_id IN (SELECT artist_id FROM artist_similarities)) AS with_edges,
       avg((artist_id IN (SELECT artist_id FROM artist_similarities))::INT) AS edge_share,
       median(latest_listeners) AS median_listeners, median(total_pct_growth) AS median_pct_growth
FROM artist_profile
GROUP BY depth
