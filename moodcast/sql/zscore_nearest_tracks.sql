-- uses: stats, complete
WITH s AS (
  SELECT s.market, s.weather_code, s.temp_code, f.track_id,
    CASE WHEN coalesce(s.bpm_sd, 0) <> 0 THEN pow((f.bpm - s.bpm_mean) / s.bpm_sd, 2) ELSE 0 END
    + CASE WHEN coalesce(s.danceability_sd, 0) <> 0 THEN pow((f.danceability - s.danceability_mean) / s.danceability_sd, 2) ELSE 0 END
    + CASE WHEN coalesce(s.happiness_sd, 0) <> 0 THEN pow((f.happiness - s.happiness_mean) / s.happiness_sd, 2) ELSE 0 END AS distance
  FROM stats s CROSS JOIN complete f
)
SELECT market, weather_code, temp_code, CAST(rank AS INTEGER) AS rank, track_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY market, weather_code, temp_code ORDER BY round(distance, 9), track_id) AS rank FROM s
) WHERE rank <= 5
