-- uses: snapshot, centroids, request_dt
WITH g AS (
  SELECT DISTINCT s.market, s.dt,
    CASE WHEN EXISTS (SELECT 1 FROM centroids c WHERE c.market = s.market AND c.weather_code = s.weather_code
                      AND c.temp_code = s.temp_code) THEN 'nearest' ELSE 'random' END AS strategy
  FROM snapshot s
),
rd AS (
  SELECT DISTINCT r.market, r.dt FROM request_dt r
  WHERE r.dt IS NOT NULL AND r.market IN (SELECT market FROM markets)
    AND NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.market = r.market AND s.dt = r.dt)
)
SELECT market, count(*) AS n_days,
  count(*) FILTER (WHERE strategy = 'nearest') AS n_nearest,
  count(*) FILTER (WHERE strategy = 'random') AS n_random,
  (count(*) FILTER (WHERE strategy = 'nearest')) / count(*) AS nearest_share,
  coalesce((SELECT count(*) FROM rd WHERE rd.market = g.market), 0) AS n_unserved
FROM g GROUP BY market
