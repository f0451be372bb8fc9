-- uses: chart, complete, centroids
WITH t AS (
  SELECT DISTINCT c.market, c.track_id FROM chart c WHERE c.track_id IS NOT NULL
),
s AS (
  SELECT t.market, t.track_id, c.weather_code, c.temp_code,
    pow(f.bpm - c.bpm_mean, 2) + pow(f.danceability - c.danceability_mean, 2) + pow(f.happiness - c.happiness_mean, 2) AS distance
  FROM t JOIN complete f ON f.track_id = t.track_id JOIN centroids c ON c.market = t.market
)
SELECT market, track_id, weather_code, temp_code, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY market, track_id ORDER BY distance, weather_code, temp_code) AS rn FROM s
) WHERE rn = 1
