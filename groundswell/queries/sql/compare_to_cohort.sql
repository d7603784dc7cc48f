SELECT * FROM cohort_comparisons
SEMI JOIN (FROM slug_requests WHERE route = 'compare') USING (artist_id, vs)
