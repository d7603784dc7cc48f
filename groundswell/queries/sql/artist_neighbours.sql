SELECT e.*, slug, display_name, size_band, latest_listeners, total_pct_growth, weeks_tracked,
       (row_number() OVER (
           PARTITION BY e.artist_id
           ORDER BY similarity_score DESC, latest_listeners DESC NULLS FIRST, similar_artist_id
       ))::INT AS rank
FROM symmetrize_edges e JOIN artist_profile p ON p.artist_id = similar_artist_id
WHERE is_display_safe AND e.artist_id IN (SELECT artist_id FROM artist_search_table)
QUALIFY rank <= 20
