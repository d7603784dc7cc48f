SELECT fullkey[3:] AS path,
       if(type = 'VARCHAR', NULL, try_cast(atom AS DOUBLE)) AS number_value,
       if(type = 'VARCHAR', atom ->> '$', NULL) AS text_value
FROM (
    SELECT to_json({
        generated_at: '2026-09-06',
        summary: {
            artist_count: (SELECT count(*) FROM artist_growth_summary),
            weeks_tracked: (SELECT max(weeks_tracked) FROM artist_growth_summary),
            latest_snapshot: (SELECT max(snapshot_date) FROM artist_snapshots)},
        growth_by_size_quintile: (
            SELECT coalesce(list({
                quintile: listener_quintile, artist_count: artists, band_min: band_min,
                band_max: band_max, avg_pct_growth: avg_pct_growth,
                median_pct_growth: median_pct_growth, p90_pct_growth: p90_pct_growth
            } ORDER BY listener_quintile), [])
            FROM growth_by_listener_quintile WHERE min_weeks = 6),
        top_growing_artists: (
            SELECT coalesce(list({
                artist_name: display_name, starting_count: listeners_start,
                ending_count: listeners_latest, total_pct_growth: total_pct_growth
            } ORDER BY rank), [])[:10]
            FROM top_small_growers JOIN artist_names USING (artist_id)),
        genre_growth: (
            SELECT coalesce(list({
                genre: genre, artist_count: artist_count,
                median_total_pct_growth: median_total_pct_growth
            } ORDER BY median_total_pct_growth DESC, genre), [])[:5]
            FROM genre_growth WHERE median_total_pct_growth IS NOT NULL)
    }) AS report), json_tree(report)
WHERE type NOT IN ('OBJECT', 'ARRAY')
