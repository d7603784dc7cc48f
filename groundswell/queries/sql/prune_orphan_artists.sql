SELECT a.id AS artist_id, a.id IN (SELECT o.artist_id FROM find_orphans o) AS pruned,
       count(kept.id) AS out_edges,
       (SELECT count(*) FROM unpruned_edges WHERE similar_artist_id = a.id) AS in_edges,
       count(e.id) - count(kept.id) AS out_edges_removed
FROM artists a
LEFT JOIN artist_similarities e ON e.artist_id = a.id
LEFT JOIN unpruned_edges kept ON kept.id = e.id
GROUP BY a.id
