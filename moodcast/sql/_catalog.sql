-- uses: chart
WITH per_day AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT market, dt, track_id, rank, artist_names, track_name,
      row_number() OVER (PARTITION BY track_id, market, dt ORDER BY rank) AS rn_
    FROM chart WHERE track_id IS NOT NULL
  ) WHERE rn_ = 1
), latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY dt DESC, market DESC, rank) AS rn_ FROM per_day
  ) WHERE rn_ = 1
)
SELECT l.track_id, l.artist_names, l.track_name, a.first_dt, a.last_dt, a.n_chart_days, a.n_markets
FROM latest l JOIN (
  SELECT track_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_chart_days,
    count(DISTINCT market) AS n_markets
  FROM per_day GROUP BY track_id
) a ON a.track_id = l.track_id
