-- uses: days
WITH k AS (SELECT * FROM days WHERE weather_code IS NOT NULL AND temp_code IS NOT NULL),
pairs AS (
  SELECT a.stn, a.dt, b.dt AS next_dt, a.weather_code AS fw, a.temp_code AS ft, b.weather_code AS tw, b.temp_code AS tt
  FROM k a JOIN k b ON b.stn = a.stn AND b.dt = strftime(strptime(a.dt, '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d')
),
counts AS (SELECT stn, fw, ft, tw, tt, count(*) AS n FROM pairs WHERE next_dt < '20240501' GROUP BY ALL),
best AS (
  SELECT stn, fw, ft, tw AS pw, tt AS pt FROM (
    SELECT *, row_number() OVER (PARTITION BY stn, fw, ft ORDER BY n DESC, tw, tt) AS r FROM counts
  ) WHERE r = 1
),
test AS (
  SELECT p.*, coalesce(b.pw, p.fw) AS pw, coalesce(b.pt, p.ft) AS pt
  FROM pairs p LEFT JOIN best b ON b.stn = p.stn AND b.fw = p.fw AND b.ft = p.ft
  WHERE p.dt >= '20240501'
)
SELECT stn, count(*) AS n_test,
  count(*) FILTER (WHERE pw = tw AND pt = tt) AS n_correct,
  (count(*) FILTER (WHERE pw = tw AND pt = tt)) / count(*) AS accuracy,
  (count(*) FILTER (WHERE fw = tw AND ft = tt)) / count(*) AS persistence_accuracy
FROM test GROUP BY stn
