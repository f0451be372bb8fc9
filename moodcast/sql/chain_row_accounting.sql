-- uses: obs, obs_accepted, obs_checked, chart_classified, centroids, snapshot
WITH ok_pages AS (SELECT * FROM track_pages WHERE status = 200 AND html IS NOT NULL),
lines AS (
  SELECT 'weather_lines' AS source, 'skipped' AS outcome, (SELECT count(*) FROM weather_lines) - count(*) AS n_rows FROM obs_checked
  UNION ALL SELECT 'weather_lines', 'rejected', count(*) FROM obs_checked WHERE reason IS NOT NULL
  UNION ALL SELECT 'weather_lines', 'stored', count(*) FROM obs
  UNION ALL SELECT 'weather_lines', 'superseded', (SELECT count(*) FROM obs_accepted) - (SELECT count(*) FROM obs)
),
pages AS (
  SELECT 'track_pages' AS source, CASE
    WHEN NOT coalesce(status = 200 AND html IS NOT NULL, false) THEN 'failed'
    WHEN EXISTS (SELECT 1 FROM track_features f WHERE f.track_id = p.track_id) THEN 'known'
    WHEN row_number() OVER (PARTITION BY track_id, coalesce(status = 200 AND html IS NOT NULL, false) ORDER BY fetched_at, page_id) = 1 THEN 'stored'
    ELSE 'superseded' END AS outcome
  FROM track_pages p
),
failures AS (
  SELECT 'fetch_failures' AS source, CASE
    WHEN EXISTS (SELECT 1 FROM track_features f WHERE f.track_id = x.track_id) THEN 'known'
    WHEN EXISTS (SELECT 1 FROM ok_pages p WHERE p.track_id = x.track_id) THEN 'recovered'
    ELSE 'remaining' END AS outcome
  FROM fetch_failures x
),
requests AS (
  SELECT 'rec_requests' AS source, CASE
    WHEN s.request_id IS NULL THEN 'unserved'
    WHEN c.market IS NOT NULL THEN 'nearest'
    ELSE 'random' END AS outcome
  FROM rec_requests r
  LEFT JOIN (SELECT DISTINCT request_id, market, weather_code, temp_code FROM snapshot) s ON s.request_id = r.request_id AND s.market = r.market
  LEFT JOIN centroids c ON c.market = s.market AND c.weather_code = s.weather_code AND c.temp_code = s.temp_code
)
SELECT * FROM lines WHERE n_rows > 0
UNION ALL SELECT 'chart_rows', coalesce(drop_reason, 'stored'), count(*) FROM chart_classified GROUP BY ALL
UNION ALL SELECT source, outcome, count(*) FROM pages GROUP BY ALL
UNION ALL SELECT source, outcome, count(*) FROM failures GROUP BY ALL
UNION ALL SELECT source, outcome, count(*) FROM requests GROUP BY ALL
