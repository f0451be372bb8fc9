-- uses: obs_codes
SELECT stn, tm, dt, CAST(substr(tm, 9, 2) AS INTEGER) AS hour, weather_code, temp_code FROM obs_codes
