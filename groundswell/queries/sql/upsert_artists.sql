-- Every column but artist_id, whose value is free for new artists.
SELECT name_key, coalesce(name, first_name) AS name, coalesce(mbid, free_mbid) AS mbid,
       stored_artist_id
FROM stored_names
FULL JOIN (
    SELECT name_key, first(name ORDER BY seq, position) AS first_name,
           first(mbid ORDER BY seq, position) FILTER (mbid IS NOT NULL AND NOT is_held) AS free_mbid
    FROM accepted_mentions WHERE load_name = 'all' GROUP BY name_key) USING (name_key)
