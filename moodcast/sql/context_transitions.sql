-- uses: days
SELECT a.stn, a.weather_code AS from_weather, a.temp_code AS from_temp,
  b.weather_code AS to_weather, b.temp_code AS to_temp, count(*) AS n_pairs
FROM days a JOIN days b ON b.stn = a.stn
  AND b.dt = strftime(strptime(a.dt, '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d')
WHERE a.weather_code IS NOT NULL AND a.temp_code IS NOT NULL
  AND b.weather_code IS NOT NULL AND b.temp_code IS NOT NULL
GROUP BY ALL
