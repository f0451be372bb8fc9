-- uses: chart, complete, days
WITH cuts AS (SELECT unnest([7, 14, 30, 60, 90, NULL]) AS max_days),
played AS (
  SELECT DISTINCT u.max_days, c.market, c.dt, c.track_id
  FROM chart c JOIN cuts u ON u.max_days IS NULL OR c.days_on_chart < u.max_days
), measured AS (
  SELECT p.market, p.max_days, d.weather_code, d.temp_code,
    unnest(['bpm', 'danceability', 'happiness']) AS feature, unnest([f.bpm, f.danceability, f.happiness]) AS x
  FROM played p
  JOIN complete f ON f.track_id = p.track_id
  JOIN markets m ON m.market = p.market
  JOIN days d ON d.stn = m.station AND d.dt = p.dt
  WHERE d.weather_code IS NOT NULL AND d.temp_code IS NOT NULL
), contexts AS (
  SELECT market, max_days, feature, count(*) AS n, var_pop(x) * count(*) AS w
  FROM measured GROUP BY market, max_days, feature, weather_code, temp_code
), within_contexts AS (
  SELECT market, max_days, feature, count(*) AS n_contexts, sum(w) AS w FROM contexts GROUP BY ALL
), overall AS (
  SELECT market, max_days, feature, count(*) AS n_rows, var_pop(x) * count(*) AS t, min(x) = max(x) AS flat
  FROM measured GROUP BY ALL
)
SELECT o.market, o.max_days, o.feature, o.n_rows, c.n_contexts,
  CASE WHEN o.n_rows > c.n_contexts AND NOT o.flat
    THEN (c.w / (o.n_rows - c.n_contexts)) / (o.t / (o.n_rows - 1)) END AS within_ratio
FROM overall o
JOIN within_contexts c ON c.market = o.market AND c.max_days IS NOT DISTINCT FROM o.max_days AND c.feature = o.feature
