-- uses: chart
SELECT market, track_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS n_days,
  min(rank) AS best_rank, CAST(sum(streams) AS BIGINT) AS total_streams, max(days_on_chart) AS max_days_on_chart
FROM chart WHERE track_id IS NOT NULL GROUP BY market, track_id
