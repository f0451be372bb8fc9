-- uses: chart
WITH b AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT market, dt, track_id, days_on_chart,
      row_number() OVER (PARTITION BY market, dt, track_id ORDER BY rank) AS rn_
    FROM chart WHERE track_id IS NOT NULL
  ) WHERE rn_ = 1
)
SELECT t.market, t.dt, t.track_id, t.days_on_chart AS reported, p.days_on_chart + 1 AS expected,
  coalesce(t.days_on_chart = p.days_on_chart + 1, false) AS agrees
FROM b t JOIN b p ON p.market = t.market AND p.track_id = t.track_id
  AND p.dt = strftime(strptime(t.dt, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')
