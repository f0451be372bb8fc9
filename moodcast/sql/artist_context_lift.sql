-- uses: profile
WITH r AS (SELECT * FROM profile WHERE weather_code IS NOT NULL AND temp_code IS NOT NULL AND artist_names IS NOT NULL),
cell AS (SELECT market, weather_code, temp_code, artist_names, count(*) AS n FROM r GROUP BY ALL),
ctx AS (SELECT market, weather_code, temp_code, count(*) AS ctx_n FROM r GROUP BY ALL),
art AS (SELECT market, artist_names, count(*) AS art_n FROM r GROUP BY ALL),
tot AS (SELECT market, count(*) AS total FROM r GROUP BY ALL)
SELECT c.market, c.weather_code, c.temp_code, c.artist_names, c.n, x.ctx_n, a.art_n,
  (c.n / x.ctx_n) / (a.art_n / t.total) AS lift
FROM cell c
JOIN art a ON a.market = c.market AND a.artist_names = c.artist_names
JOIN ctx x ON x.market = c.market AND x.weather_code = c.weather_code AND x.temp_code = c.temp_code
JOIN tot t ON t.market = c.market
WHERE a.art_n >= 20
