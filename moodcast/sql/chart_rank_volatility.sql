-- uses: chart
WITH b AS (SELECT market, dt, track_id, min(rank) AS r FROM chart WHERE track_id IS NOT NULL GROUP BY ALL)
SELECT a.market, a.track_id, count(*) AS n_pairs, avg(abs(n.r - a.r)) AS mean_abs_change,
  max(abs(n.r - a.r)) AS max_abs_change
FROM b a JOIN b n ON n.market = a.market AND n.track_id = a.track_id
  AND n.dt = strftime(strptime(a.dt, '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d')
GROUP BY a.market, a.track_id
