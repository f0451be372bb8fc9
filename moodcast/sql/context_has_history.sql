-- uses: centroids
SELECT m.market, CAST(w.w AS INTEGER) AS weather_code, CAST(t.t AS INTEGER) AS temp_code,
  coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_rows, 0) > 0 AS has_history
FROM markets m
CROSS JOIN (SELECT range AS w FROM range(4)) w
CROSS JOIN (SELECT range AS t FROM range(6)) t
LEFT JOIN centroids c ON c.market = m.market AND c.weather_code = w.w AND c.temp_code = t.t
