-- uses: chart
SELECT market, dt, rank, track_id, artist_names, track_name, days_on_chart, streams, loaded_at FROM chart
