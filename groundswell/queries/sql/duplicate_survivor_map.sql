SELECT artist_id AS loser_id, survivor_id FROM artist_survivors WHERE artist_id <> survivor_id
