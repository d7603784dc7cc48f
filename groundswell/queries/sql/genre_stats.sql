SELECT genre_id, genre, count(*) AS artist_count,
       round(avg(latest_listeners))::BIGINT AS avg_listeners,
       round(avg(latest_playcount / nullif(latest_listeners, 0))::DECIMAL(28, 9), 2)::DOUBLE
           AS avg_plays_per_listener,
       count(*) FILTER (starting_listeners >= 250000) AS large_count,
       count(*) FILTER (starting_listeners < 250000) AS small_count
FROM genres g JOIN genre_artists ON genre_id = g.id JOIN artist_base USING (artist_id)
GROUP BY ALL
