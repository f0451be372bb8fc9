-- uses: chart
SELECT market, dt, track_id, min(rank) AS best_rank FROM chart WHERE track_id IS NOT NULL GROUP BY ALL
