-- uses: chart
SELECT market, dt, rank, track_id, artist_names, track_name, days_on_chart, streams
FROM chart WHERE days_on_chart < 30
