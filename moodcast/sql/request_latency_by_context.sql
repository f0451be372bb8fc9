-- uses: snapshot
WITH late AS (
  SELECT s.weather_code, s.temp_code, s.market, s.dt,
    epoch_us(r.requested_at) - epoch_us(strptime(s.dt || '0700', '%Y%m%d%H%M')) AS us
  FROM snapshot s JOIN rec_requests r ON r.request_id = s.request_id
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY weather_code, temp_code ORDER BY us) AS place,
    count(*) OVER (PARTITION BY weather_code, temp_code) AS n
  FROM late
)
SELECT weather_code, temp_code, count(*) AS n_requests, count(DISTINCT (market, dt)) AS n_days,
  min(us) / 1e6 AS min_s,
  min(CASE WHEN place = (10 * n + 99) // 100 THEN us END) / 1e6 AS p10_s,
  min(CASE WHEN place = (50 * n + 99) // 100 THEN us END) / 1e6 AS p50_s,
  min(CASE WHEN place = (90 * n + 99) // 100 THEN us END) / 1e6 AS p90_s,
  max(us) / 1e6 AS max_s
FROM placed GROUP BY weather_code, temp_code
