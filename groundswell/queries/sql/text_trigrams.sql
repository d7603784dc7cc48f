-- The distinct trigrams of every valid query and of every searchable name.
SELECT *, count(*) OVER (PARTITION BY phrase_id) AS trigrams
FROM (
    SELECT DISTINCT * EXCLUDE (word),
           unnest([word[i:i + 2] FOR i IN range(1, length(word) - 1)]) AS trigram
    FROM (
        SELECT *, (row_number() OVER (ORDER BY is_query, phrase))::INT AS phrase_id,
               '  ' || unnest(regexp_extract_all(lower(phrase), '[\p{L}\p{Nd}]+')) || ' ' AS word
        FROM (SELECT query AS phrase, true AS is_query
              FROM parsed_requests WHERE route = 'search' AND is_valid
              UNION SELECT name_norm, false FROM artist_search_table)))
