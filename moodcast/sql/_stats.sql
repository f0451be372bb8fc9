-- uses: usable
SELECT market, weather_code, temp_code, count(*) AS n_rows,
  avg(bpm) AS bpm_mean, stddev_samp(bpm) AS bpm_sd,
  avg(danceability) AS danceability_mean, stddev_samp(danceability) AS danceability_sd,
  avg(happiness) AS happiness_mean, stddev_samp(happiness) AS happiness_sd
FROM usable GROUP BY market, weather_code, temp_code
