-- uses: profile
WITH r AS (SELECT * FROM profile WHERE weather_code IS NOT NULL AND bpm IS NOT NULL
             AND danceability IS NOT NULL AND happiness IS NOT NULL)
SELECT market,
  count(*) FILTER (WHERE weather_code IN (2, 3)) AS n_wet,
  count(*) FILTER (WHERE weather_code IN (0, 1)) AS n_dry,
  avg(bpm) FILTER (WHERE weather_code IN (2, 3)) - avg(bpm) FILTER (WHERE weather_code IN (0, 1)) AS bpm_diff,
  avg(danceability) FILTER (WHERE weather_code IN (2, 3)) - avg(danceability) FILTER (WHERE weather_code IN (0, 1)) AS danceability_diff,
  avg(happiness) FILTER (WHERE weather_code IN (2, 3)) - avg(happiness) FILTER (WHERE weather_code IN (0, 1)) AS happiness_diff
FROM r GROUP BY market
