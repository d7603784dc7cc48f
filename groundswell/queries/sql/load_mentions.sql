-- The entries that each load resolves.
SELECT 'all' AS load_name, * FROM list_entries
UNION ALL
SELECT 'chart', * FROM list_entries WHERE method = 'chart.getTopArtists' AND page IS NOT NULL
UNION ALL
SELECT 'genre', e.*
FROM list_entries e JOIN genre_vocabulary v ON genre = subject AND v.run_date = e.run_date
WHERE method = 'tag.getTopArtists' AND list_rank IS NOT NULL
UNION ALL
SELECT 'country', * FROM list_entries
WHERE method = 'geo.getTopArtists' AND subject IS NOT NULL AND list_rank IS NOT NULL
UNION ALL
SELECT 'similar', * FROM list_entries
WHERE method = 'artist.getSimilar' AND match IS NOT NULL
  AND seq IN (SELECT seq FROM resolve_artist_lookups JOIN similarity_worklist USING (artist_id))
