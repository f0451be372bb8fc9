-- uses: usable
WITH train AS (
  SELECT market, weather_code, temp_code, count(*) AS n_rows,
    avg(bpm) AS bm, avg(danceability) AS dm, avg(happiness) AS hm
  FROM usable WHERE dt < '20240501' GROUP BY ALL
),
test AS (
  SELECT * FROM usable WHERE dt >= '20240501' AND market IN (SELECT market FROM train)
),
scored AS (
  SELECT t.market, t.dt, t.track_id, t.weather_code AS tw, t.temp_code AS tt, c.weather_code, c.temp_code, c.n_rows,
    pow(t.bpm - c.bm, 2) + pow(t.danceability - c.dm, 2) + pow(t.happiness - c.hm, 2) AS d
  FROM test t JOIN train c ON c.market = t.market
),
per_row AS (
  SELECT market, dt, track_id, min(d) AS best,
    min(d) FILTER (WHERE weather_code = tw AND temp_code = tt) AS true_d,
    max(n_rows) FILTER (WHERE weather_code = tw AND temp_code = tt) AS true_n
  FROM scored GROUP BY ALL
),
modal AS (SELECT market, max(n_rows) AS modal_n FROM train GROUP BY market)
SELECT p.market, count(*) AS n_test,
  count(*) FILTER (WHERE p.true_d <= p.best + 1e-9) AS n_correct,
  (count(*) FILTER (WHERE p.true_d <= p.best + 1e-9)) / count(*) AS accuracy,
  (count(*) FILTER (WHERE p.true_n = m.modal_n)) / count(*) AS baseline
FROM per_row p JOIN modal m ON m.market = p.market
GROUP BY p.market
