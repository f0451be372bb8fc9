-- uses: market_days
SELECT market, count(*) AS n_days,
  CASE WHEN count(*) >= 2 AND var_pop(ta_mean) > 0 AND var_pop(CAST(day_streams AS DOUBLE)) > 0
    THEN corr(ta_mean, CAST(day_streams AS DOUBLE)) END AS pearson
FROM market_days WHERE n_streams > 0 AND ta_mean IS NOT NULL GROUP BY market
