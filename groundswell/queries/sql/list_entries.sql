SELECT seq, position::INT AS position, method, run_date, artist_id AS source_id, subject, page,
       if(json_type(entry -> 'name') IN ('OBJECT', 'ARRAY'), NULL, entry ->> 'name') AS name,
       lower(trim(name, ' ')) AS name_key,
       if(json_type(entry -> 'mbid') IN ('OBJECT', 'ARRAY'), NULL, nullif(entry ->> 'mbid', ''))
           AS mbid,
       try_cast(regexp_extract(entry ->> '$."@attr".rank', '^[0-9]{1,9}$') AS INT) AS list_rank,
       if(isfinite(try_cast(entry ->> 'match' AS DOUBLE)),
          try_cast(entry ->> 'match' AS DOUBLE), NULL) AS match
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM (
        SELECT *,
               CASE WHEN method = 'chart.getTopArtists'
                    THEN json_extract(doc, '$.artists.artist[*]')
                    WHEN method IN ('tag.getTopArtists', 'geo.getTopArtists')
                    THEN json_extract(doc, '$.topartists.artist[*]')
                    WHEN method = 'artist.getSimilar'
                    THEN json_extract(doc, '$.similarartists.artist[*]') END AS entries
        FROM response_outcomes WHERE outcome = 'ok'))
