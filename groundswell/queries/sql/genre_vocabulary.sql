SELECT run_date, genre,
       (row_number() OVER (PARTITION BY run_date ORDER BY min(place)))::INT AS genre_position
FROM (
    SELECT run_date, generate_subscripts(tags, 1) AS place,
           regexp_replace(lower(unnest(tags) ->> 'name'),
                          '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS genre
    FROM (
        SELECT run_date, json_extract(arg_min(doc, seq), '$.tags.tag[*]') AS tags
        FROM response_outcomes WHERE method = 'chart.getTopTags' AND outcome = 'ok'
        GROUP BY run_date))
WHERE genre NOT IN ('', 'seen live', 'female vocalists', 'female vocalist', 'male vocalists',
                    'bookmark', 'favorites', 'albums i own', 'love', 'beautiful', 'cover',
                    'mellow', 'guitar', 'piano', '80s', '90s', '00s', '70s', '60s')
GROUP BY run_date, genre
QUALIFY genre_position <= 100
