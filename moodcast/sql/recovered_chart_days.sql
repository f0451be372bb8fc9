-- uses: chart, chart_classified
WITH last AS (SELECT max(dt) AS last_dt FROM chart),
landed AS (SELECT DISTINCT market, dt FROM chart),
next_day AS (
  SELECT c.market, strftime(strptime(c.dt, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS dt,
    CASE WHEN regexp_full_match(trim(k.previous_rank), '[0-9]+') THEN try_cast(trim(k.previous_rank) AS INTEGER) END AS before,
    c.rank, c.track_id, c.artist_names, c.track_name, c.days_on_chart
  FROM chart c
  JOIN chart_classified k ON k.market = c.market AND k.dt = c.dt AND k.rank_int = c.rank AND k.drop_reason IS NULL
), lost AS (
  SELECT n.*, row_number() OVER (PARTITION BY n.market, n.dt, before ORDER BY n.rank) AS place
  FROM next_day n
  JOIN markets m ON m.market = n.market
    AND strptime(n.dt, '%Y%m%d') BETWEEN try_strptime(m.since, '%Y-%m-%d') AND (SELECT strptime(last_dt, '%Y%m%d') FROM last)
  ANTI JOIN landed l ON l.market = n.market AND l.dt = n.dt
  WHERE before > 0
)
SELECT market, dt, before AS rank, track_id, artist_names, track_name, days_on_chart - 1 AS days_on_chart
FROM lost WHERE place = 1
