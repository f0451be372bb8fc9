-- uses: profile
SELECT market, substr(dt, 1, 6) AS month, count(*) AS n_rows,
  avg(bpm) AS bpm_mean, avg(danceability) AS danceability_mean, avg(happiness) AS happiness_mean
FROM profile WHERE bpm IS NOT NULL AND danceability IS NOT NULL AND happiness IS NOT NULL
GROUP BY ALL
