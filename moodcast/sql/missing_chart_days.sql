-- uses: chart
WITH last AS (SELECT max(dt) AS last_dt FROM chart),
spine AS (
  SELECT m.market, strftime(CAST(g.day AS DATE), '%Y%m%d') AS dt
  FROM markets m, last,
    LATERAL (SELECT unnest(generate_series(CAST(try_strptime(m.since, '%Y-%m-%d') AS DATE),
                                          CAST(strptime(last.last_dt, '%Y%m%d') AS DATE), INTERVAL 1 DAY)) AS day) g
  WHERE try_strptime(m.since, '%Y-%m-%d') <= strptime(last.last_dt, '%Y%m%d')
)
SELECT market, dt FROM spine
EXCEPT ALL
SELECT DISTINCT market, dt FROM chart
