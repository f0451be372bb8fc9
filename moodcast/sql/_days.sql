-- uses: obs
SELECT stn, dt, count(*) AS n_obs,
  CAST(sum(CAST(ta AS DECIMAL(18,2))) AS DOUBLE) / count(ta) AS ta_mean,
  CAST(sum(CAST(rn AS DECIMAL(18,2))) AS DOUBLE) / count(rn) AS rn_mean,
  CAST(sum(CAST(rn_day AS DECIMAL(18,2))) AS DOUBLE) / count(rn_day) AS rn_day_mean,
  CAST(sum(CAST(sd_hr3 AS DECIMAL(18,2))) AS DOUBLE) / count(sd_hr3) AS sd_hr3_mean,
  CAST(sum(CAST(sd_day AS DECIMAL(18,2))) AS DOUBLE) / count(sd_day) AS sd_day_mean,
  CAST(sum(CAST(ca_tot AS DECIMAL(18,2))) AS DOUBLE) / count(ca_tot) AS ca_tot_mean,
  CAST(CASE
    WHEN coalesce(sum(CAST(sd_day AS DECIMAL(18,2))) > 0, false) OR coalesce(sum(CAST(sd_hr3 AS DECIMAL(18,2))) > 0, false) THEN 3
    WHEN coalesce(sum(CAST(rn AS DECIMAL(18,2))) > 0, false) OR coalesce(sum(CAST(rn_day AS DECIMAL(18,2))) > 0, false) THEN 2
    WHEN coalesce(sum(CAST(ca_tot AS DECIMAL(18,2))) >= 5 * count(ca_tot), false) THEN 1
    ELSE 0 END AS INTEGER) AS weather_code,
  CAST(CASE
    WHEN sum(CAST(ta AS DECIMAL(18,2))) <= 0 THEN 0
    WHEN sum(CAST(ta AS DECIMAL(18,2))) <= 10 * count(ta) THEN 1
    WHEN sum(CAST(ta AS DECIMAL(18,2))) <= 15 * count(ta) THEN 2
    WHEN sum(CAST(ta AS DECIMAL(18,2))) <= 20 * count(ta) THEN 3
    WHEN sum(CAST(ta AS DECIMAL(18,2))) <= 25 * count(ta) THEN 4
    WHEN sum(CAST(ta AS DECIMAL(18,2))) > 25 * count(ta) THEN 5
  END AS INTEGER) AS temp_code
FROM obs GROUP BY stn, dt
