SELECT artist_id, tag, tag_position::INT AS tag_position, run_date AS fetched_at, genre_id,
       genre_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM genre_artists) AS fills_gap
FROM (
    SELECT *,
           regexp_replace(lower(entry ->> 'name'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS tag
    FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS tag_position
        FROM (SELECT *, json_extract(doc, '$.artist.tags.tag[*]') AS entries FROM response_outcomes
              WHERE outcome = 'ok' AND method = 'artist.getInfo'))
    WHERE json_type(entry -> 'name') = 'VARCHAR')
LEFT JOIN (
    SELECT regexp_replace(lower(genre), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS tag,
           min(id) AS genre_id
    FROM genres GROUP BY ALL) USING (tag)
WHERE tag <> '' AND artist_id IN (SELECT id FROM artists)
QUALIFY row_number() OVER (PARTITION BY artist_id, tag ORDER BY seq, tag_position) = 1
