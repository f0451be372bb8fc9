-- uses: request_dt, snapshot
SELECT r.market, r.dt, count(*) AS n_requests, min(r.requested_at) AS first_requested_at,
  max(r.requested_at) AS last_requested_at,
  r.market IN (SELECT market FROM markets) AS known_market,
  EXISTS (SELECT 1 FROM snapshot s WHERE s.market = r.market AND s.dt = r.dt) AS has_snapshot
FROM request_dt r WHERE r.dt IS NOT NULL GROUP BY r.market, r.dt
