-- uses: obs_accepted
WITH v AS (
  SELECT stn, tm, count(*) AS n, min(fetched_at) AS f, max(fetched_at) AS l
  FROM obs_accepted
  GROUP BY stn, tm, wd, ws, gst_wd, gst_ws, gst_tm, pa, ps, pt, pr, ta, td, hm, pv, rn, rn_day, rn_jun, rn_int,
    sd_hr3, sd_day, sd_tot, wc, wp, ww, ca_tot, ca_mid, ch_min, ct, ct_top, ct_mid, ct_low, vs, ss, si, st_gd,
    ts, te_005, te_01, te_02, te_03, st_sea, wh, bf, ir, ix
)
SELECT stn, tm, CAST(sum(n) AS BIGINT) AS n_lines, count(*) AS n_variants,
  min(f) AS first_fetched_at, max(l) AS last_fetched_at
FROM v GROUP BY stn, tm HAVING count(*) > 1
