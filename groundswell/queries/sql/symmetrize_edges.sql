SELECT artist_id, similar_artist_id, max(similarity_score) AS similarity_score
FROM (
    SELECT artist_id, similar_artist_id, similarity_score FROM artist_similarities
    UNION ALL
    SELECT similar_artist_id, artist_id, similarity_score FROM artist_similarities)
WHERE artist_id <> similar_artist_id
GROUP BY ALL
