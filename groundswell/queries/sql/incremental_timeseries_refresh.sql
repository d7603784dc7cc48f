SELECT * FROM artist_timeseries
