-- uses: chart, complete, days
WITH fresh AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT market, dt, track_id, artist_names, track_name, streams,
      row_number() OVER (PARTITION BY market, dt, track_id ORDER BY rank) AS rn_
    FROM chart WHERE days_on_chart < 30 AND track_id IS NOT NULL
  ) WHERE rn_ = 1
)
SELECT f.market, f.dt, f.track_id, f.artist_names, f.track_name, f.streams,
  c.bpm, c.danceability, c.happiness, d.weather_code, d.temp_code
FROM fresh f
LEFT JOIN complete c ON c.track_id = f.track_id
LEFT JOIN markets m ON m.market = f.market
LEFT JOIN days d ON d.stn = m.station AND d.dt = f.dt
