-- Each request with every row that its parameters would be answered with.
SELECT request_id, rank, artist_id AS listed_id, true AS flag
FROM parsed_requests JOIN search_artists USING (query, result_limit) WHERE route = 'search'
UNION ALL
SELECT request_id, rank, artist_id, false
FROM parsed_requests JOIN suggest_artists USING (query) WHERE route = 'search'
UNION ALL
SELECT request_id, 1, NULL, NULL FROM parsed_requests WHERE route IN ('profile', 'stats')
UNION ALL
SELECT request_id, week_number, NULL, NULL
FROM parsed_requests r JOIN lookup_timeseries ON requested_slug = r.slug WHERE route = 'timeseries'
UNION ALL
SELECT request_id, rank, similar_artist_id, NULL
FROM parsed_requests r JOIN lookup_similar ON requested_slug = r.slug WHERE route = 'similar'
UNION ALL
SELECT request_id, rank, artist_id, NULL
FROM parsed_requests r JOIN leaderboard_slices b USING (slice_type, result_limit)
WHERE route = 'leaderboards' AND b.slice_key = coalesce(r.slice_key, 'all')
UNION ALL
SELECT request_id, rank, NULL, NULL
FROM parsed_requests r JOIN lookup_genres ON requested = coalesce(r.genre, '')
WHERE route = 'genres' AND (status = 'list') = (r.genre IS NULL)
UNION ALL
SELECT request_id, week_number, NULL, cohort_available
FROM parsed_requests r JOIN compare_to_cohort c ON artist_id = wanted_id AND c.vs = r.vs
WHERE route = 'compare'
UNION ALL
SELECT request_id, week_number, NULL, cohort_available
FROM parsed_requests JOIN compare_to_peers ON artist_id = wanted_id
WHERE route = 'compare' AND vs = 'similar'
