WITH earlier AS (
    WITH artist_snapshots AS (
        SELECT * FROM artist_snapshots WHERE snapshot_date <= DATE '2026-08-23')
    SELECT * FROM (@serving_rows)),
compared AS (
    SELECT model, row_key,
           CASE WHEN e.content IS NULL THEN 'added' WHEN l.content IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           [name FOR name IN list_sort(json_keys(l.content))
                 IF json_extract_string(l.content, name)
                    IS DISTINCT FROM json_extract_string(e.content, name)] AS differing
    FROM earlier e FULL JOIN (@serving_rows) l USING (model, row_key))
SELECT model, row_key, change_type,
       if(change_type = 'changed', array_to_string(differing, ','), NULL) AS changed_columns
FROM compared
WHERE change_type <> 'changed' OR differing <> []
