SELECT lower(trim(name, ' ')) AS name_key, id AS stored_artist_id, name, mbid
FROM artists
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY id) = 1
