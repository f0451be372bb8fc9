-- uses: usable
SELECT market, weather_code, temp_code, count(*) AS n_rows,
  avg(bpm) AS bpm_mean, avg(danceability) AS danceability_mean, avg(happiness) AS happiness_mean
FROM usable GROUP BY market, weather_code, temp_code
