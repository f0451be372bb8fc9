-- uses: centroids, complete
SELECT market, weather_code, temp_code, CAST(rank AS INTEGER) AS rank, track_id, distance FROM (
  SELECT c.market, c.weather_code, c.temp_code, f.track_id,
    pow(f.bpm - c.bpm_mean, 2) + pow(f.danceability - c.danceability_mean, 2) + pow(f.happiness - c.happiness_mean, 2) AS distance,
    row_number() OVER (PARTITION BY c.market, c.weather_code, c.temp_code
      ORDER BY round(pow(f.bpm - c.bpm_mean, 2) + pow(f.danceability - c.danceability_mean, 2) + pow(f.happiness - c.happiness_mean, 2), 9), f.track_id) AS rank
  FROM centroids c CROSS JOIN complete f
) WHERE rank <= 3
