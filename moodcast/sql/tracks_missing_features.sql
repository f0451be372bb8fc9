-- uses: chart
SELECT track_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_rows
FROM chart WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track_features)
GROUP BY track_id
