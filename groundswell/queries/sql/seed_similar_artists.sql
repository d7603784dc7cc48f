SELECT source_id AS artist_id, name AS similar_name, mbid AS similar_mbid,
       match AS similarity_score, run_date AS fetched_at, stored_artist_id AS stored_target_id
FROM accepted_mentions
WHERE load_name = 'similar'
QUALIFY row_number() OVER (PARTITION BY source_id, name ORDER BY seq, position) = 1
