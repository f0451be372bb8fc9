-- uses: obs_codes
SELECT stn, dt, weather_code, strict_code, weather_code <> strict_code AS differs
FROM obs_codes WHERE substr(tm, 9, 4) = '0700'
