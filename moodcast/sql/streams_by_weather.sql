-- uses: market_days
SELECT market, weather_code, count(*) AS n_days, CAST(sum(day_streams) AS BIGINT) AS total_streams,
  sum(day_streams) / count(*) AS mean_daily_streams
FROM market_days GROUP BY market, weather_code
