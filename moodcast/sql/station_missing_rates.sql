-- uses: obs
WITH s AS (
  SELECT stn, count(*) AS n_obs, count(DISTINCT dt) AS n_days,
    count(*) FILTER (WHERE ta IS NULL) AS ta, count(*) FILTER (WHERE rn IS NULL) AS rn,
    count(*) FILTER (WHERE rn_day IS NULL) AS rn_day, count(*) FILTER (WHERE sd_hr3 IS NULL) AS sd_hr3,
    count(*) FILTER (WHERE sd_day IS NULL) AS sd_day, count(*) FILTER (WHERE ca_tot IS NULL) AS ca_tot
  FROM obs GROUP BY stn
), u AS (
  UNPIVOT s ON ta, rn, rn_day, sd_hr3, sd_day, ca_tot INTO NAME measure VALUE n_null
)
SELECT stn, measure, n_obs, CAST(n_null AS BIGINT) AS n_null, n_null / n_obs AS null_share,
  CAST(24 * n_days AS BIGINT) AS n_hours_expected, CAST(24 * n_days - n_obs AS BIGINT) AS n_missing_hours
FROM u
