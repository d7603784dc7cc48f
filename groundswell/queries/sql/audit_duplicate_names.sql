SELECT (row_number() OVER (ORDER BY artist_count DESC, name_key))::INT AS rank, *
FROM (
    SELECT lower(trim(name, ' ')) AS name_key, count(*) AS artist_count, min(id) AS survivor_id
    FROM artists GROUP BY name_key HAVING count(*) > 1)
QUALIFY rank <= 20
