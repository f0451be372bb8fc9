-- uses: obs
SELECT *,
  CAST(CASE
    WHEN coalesce(sd_day > 0, false) OR coalesce(sd_hr3 > 0, false) THEN 3
    WHEN coalesce(rn > 0, false) OR coalesce(rn_day > 0, false) THEN 2
    WHEN coalesce(ca_tot >= 5, false) THEN 1
    ELSE 0 END AS INTEGER) AS weather_code,
  CAST(CASE
    WHEN coalesce(sd_day > 0, false) OR coalesce(sd_hr3 > 0, false) THEN 3
    WHEN (rn_day IS NOT NULL AND coalesce(rn > 0, false)) OR coalesce(rn_day > 0, false) THEN 2
    WHEN coalesce(ca_tot >= 5, false) THEN 1
    ELSE 0 END AS INTEGER) AS strict_code,
  CAST(CASE WHEN ta <= 0 THEN 0 WHEN ta <= 10 THEN 1 WHEN ta <= 15 THEN 2 WHEN ta <= 20 THEN 3
    WHEN ta <= 25 THEN 4 WHEN ta > 25 THEN 5 END AS INTEGER) AS temp_code
FROM obs
