-- uses: chart, days
SELECT c.market, c.dt, sum(c.streams) AS day_streams, count(c.streams) AS n_streams,
  any_value(d.weather_code) AS weather_code, any_value(d.ta_mean) AS ta_mean
FROM chart c
JOIN markets m ON m.market = c.market
JOIN days d ON d.stn = m.station AND d.dt = c.dt
GROUP BY c.market, c.dt
