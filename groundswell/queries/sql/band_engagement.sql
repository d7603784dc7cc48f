SELECT size_band,
       round(avg(latest_playcount / nullif(latest_listeners, 0))::DECIMAL(28, 9), 2)::DOUBLE
           AS avg_plays_per_listener,
       round(avg(latest_listeners))::BIGINT AS avg_listeners, count(*) AS artists
FROM artist_base
GROUP BY size_band
