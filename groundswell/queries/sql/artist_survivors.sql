SELECT id AS artist_id, min(id) OVER (PARTITION BY lower(trim(name, ' '))) AS survivor_id
FROM artists
