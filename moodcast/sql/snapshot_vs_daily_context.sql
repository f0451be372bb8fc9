-- uses: obs_codes, days
SELECT s.stn, count(*) AS n_days,
  count(*) FILTER (WHERE s.weather_code = d.weather_code) AS n_same_weather,
  count(*) FILTER (WHERE s.weather_code = d.weather_code AND s.temp_code = d.temp_code) AS n_same_context,
  (count(*) FILTER (WHERE s.weather_code = d.weather_code AND s.temp_code = d.temp_code)) / count(*) AS agreement
FROM obs_codes s JOIN days d ON d.stn = s.stn AND d.dt = s.dt
WHERE substr(s.tm, 9, 4) = '0700'
GROUP BY s.stn
