-- uses: request_dt, obs_codes
SELECT r.request_id, r.market, r.dt, m.station, o.weather_code, o.temp_code
FROM request_dt r
JOIN markets m ON m.market = r.market
JOIN obs_codes o ON o.stn = m.station AND o.tm = r.dt || '0700'
WHERE r.dt IS NOT NULL
