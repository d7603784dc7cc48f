-- Every column but the time of the build.
SELECT count(*) AS artists_total,
       count(*) FILTER (size_band = '<10k') AS artists_lt10k,
       count(*) FILTER (size_band = '10k-50k') AS artists_10k_50k,
       count(*) FILTER (size_band = '50k-100k') AS artists_50k_100k,
       count(*) FILTER (size_band = '100k-250k') AS artists_100k_250k,
       count(*) FILTER (size_band = '250k-500k') AS artists_250k_500k,
       count(*) FILTER (size_band = '500k-1M') AS artists_500k_1m,
       count(*) FILTER (size_band = '1M+') AS artists_1m_plus,
       (SELECT count(*) FROM artist_profile) AS artists_with_profile,
       (SELECT count(*) FROM artist_search_table) AS artists_searchable,
       count(*) FILTER (NOT is_display_safe) AS artists_redacted,
       (SELECT count(DISTINCT artist_id) FROM genre_artists) AS artists_with_genre,
       (SELECT count(DISTINCT artist_id) FROM artist_neighbours) AS artists_with_similar,
       (SELECT count(*) FROM genres) AS genres_total,
       (SELECT count(DISTINCT artist_id) FROM artist_snapshots) AS artists_with_history,
       (SELECT count(*) FROM artist_snapshots) AS snapshot_rows,
       (SELECT count(DISTINCT snapshot_date) FROM artist_snapshots) AS snapshot_dates,
       min(first_snapshot_date) AS first_snapshot_date,
       max(latest_snapshot_date) AS latest_snapshot_date,
       (DATE '2026-09-06' - max(latest_snapshot_date))::INT AS days_since_snapshot,
       (SELECT count(DISTINCT snapshot_date) FROM artist_timeseries) AS weeks_in_series,
       (SELECT min(snapshot_date) FROM artist_timeseries) AS series_start_date
FROM artist_base
