-- uses: snapshot, profile, chart
WITH known AS (
  SELECT track_id, bpm, danceability, happiness, stored_at
  FROM track_features WHERE bpm IS NOT NULL AND danceability IS NOT NULL AND happiness IS NOT NULL
), asked AS (
  SELECT DISTINCT market, dt, weather_code, temp_code, strptime(dt, '%Y%m%d') AS day
  FROM snapshot WHERE weather_code IS NOT NULL AND temp_code IS NOT NULL
), means AS (
  SELECT a.market, a.dt, a.day, a.weather_code, a.temp_code, count(*) AS n_history,
    avg(k.bpm) AS b, avg(k.danceability) AS d, avg(k.happiness) AS h
  FROM asked a
  JOIN profile p ON p.market = a.market AND p.dt < a.dt
    AND p.weather_code = a.weather_code AND p.temp_code = a.temp_code
  JOIN known k ON k.track_id = p.track_id AND k.stored_at < a.day
  GROUP BY ALL
), scored AS (
  SELECT m.*, k.track_id, pow(k.bpm - b, 2) + pow(k.danceability - d, 2) + pow(k.happiness - h, 2) AS distance,
    EXISTS (SELECT 1 FROM chart c WHERE c.market = m.market AND c.dt = m.dt AND c.track_id = k.track_id) AS played
  FROM means m JOIN known k ON k.stored_at < m.day
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY market, dt ORDER BY round(distance, 9), track_id) AS rank,
    avg(CAST(played AS INTEGER)) OVER (PARTITION BY market, dt) AS share
  FROM scored
), charted_days AS (SELECT DISTINCT market, dt FROM chart)
SELECT r.market, r.dt, r.weather_code, r.temp_code, r.n_history, CAST(r.rank AS INTEGER) AS rank, r.track_id, r.distance,
  CASE WHEN c.dt IS NOT NULL THEN r.played END AS charted,
  CASE WHEN c.dt IS NOT NULL THEN r.share END AS baseline
FROM ranked r LEFT JOIN charted_days c ON c.market = r.market AND c.dt = r.dt
WHERE r.rank <= 3
