SELECT artist_id, unnest(cohort)
FROM (
    SELECT artist_id, unnest([{cohort_type: 'all', cohort_key: 'all'},
                              {cohort_type: 'size_band', cohort_key: size_band},
                              {cohort_type: 'genre', cohort_key: primary_genre}]) AS cohort
    FROM artist_profile JOIN artist_timeseries USING (artist_id)
    WHERE snapshot_date = (SELECT min(snapshot_date) FROM artist_timeseries))
WHERE cohort.cohort_key IS NOT NULL
