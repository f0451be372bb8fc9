-- uses: days
SELECT stn, substr(dt, 1, 6) AS month, weather_code, temp_code, count(*) AS n_days
FROM days GROUP BY ALL
