SELECT m.*, stored_artist_id, holder.id IS NOT NULL AS is_held
FROM load_mentions m
LEFT JOIN artists holder ON holder.mbid = m.mbid
LEFT JOIN stored_names USING (name_key)
WHERE name_key <> ''
QUALIFY m.mbid IS NULL
     OR name_key = coalesce(
            lower(trim(holder.name, ' ')),
            first(name_key) OVER (PARTITION BY load_name, m.mbid ORDER BY seq, position))
