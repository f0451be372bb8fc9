-- uses: obs_checked
SELECT
  TRY_CAST(TRY_CAST(toks[2] AS DOUBLE) AS INTEGER) AS stn,
  toks[1] AS tm,
  substr(toks[1], 1, 8) AS dt,
  CASE WHEN TRY_CAST(toks[3] AS DOUBLE) <> -9 AND TRY_CAST(toks[3] AS DOUBLE) = floor(TRY_CAST(toks[3] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[3] AS DOUBLE) AS INTEGER) END AS wd,
  CASE WHEN TRY_CAST(toks[4] AS DOUBLE) <> -9 THEN TRY_CAST(toks[4] AS DOUBLE) END AS ws,
  CASE WHEN TRY_CAST(toks[5] AS DOUBLE) <> -9 AND TRY_CAST(toks[5] AS DOUBLE) = floor(TRY_CAST(toks[5] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[5] AS DOUBLE) AS INTEGER) END AS gst_wd,
  CASE WHEN TRY_CAST(toks[6] AS DOUBLE) <> -9 THEN TRY_CAST(toks[6] AS DOUBLE) END AS gst_ws,
  CASE WHEN TRY_CAST(toks[7] AS DOUBLE) <> -9 AND TRY_CAST(toks[7] AS DOUBLE) = floor(TRY_CAST(toks[7] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[7] AS DOUBLE) AS INTEGER) END AS gst_tm,
  CASE WHEN TRY_CAST(toks[8] AS DOUBLE) <> -9 THEN TRY_CAST(toks[8] AS DOUBLE) END AS pa,
  CASE WHEN TRY_CAST(toks[9] AS DOUBLE) <> -9 THEN TRY_CAST(toks[9] AS DOUBLE) END AS ps,
  CASE WHEN TRY_CAST(toks[10] AS DOUBLE) <> -9 AND TRY_CAST(toks[10] AS DOUBLE) = floor(TRY_CAST(toks[10] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[10] AS DOUBLE) AS INTEGER) END AS pt,
  CASE WHEN TRY_CAST(toks[11] AS DOUBLE) <> -9 THEN TRY_CAST(toks[11] AS DOUBLE) END AS pr,
  CASE WHEN TRY_CAST(toks[12] AS DOUBLE) <> -9 THEN TRY_CAST(toks[12] AS DOUBLE) END AS ta,
  CASE WHEN TRY_CAST(toks[13] AS DOUBLE) <> -9 THEN TRY_CAST(toks[13] AS DOUBLE) END AS td,
  CASE WHEN TRY_CAST(toks[14] AS DOUBLE) <> -9 THEN TRY_CAST(toks[14] AS DOUBLE) END AS hm,
  CASE WHEN TRY_CAST(toks[15] AS DOUBLE) <> -9 THEN TRY_CAST(toks[15] AS DOUBLE) END AS pv,
  CASE WHEN TRY_CAST(toks[16] AS DOUBLE) <> -9 THEN TRY_CAST(toks[16] AS DOUBLE) END AS rn,
  CASE WHEN TRY_CAST(toks[17] AS DOUBLE) <> -9 THEN TRY_CAST(toks[17] AS DOUBLE) END AS rn_day,
  CASE WHEN TRY_CAST(toks[18] AS DOUBLE) <> -9 THEN TRY_CAST(toks[18] AS DOUBLE) END AS rn_jun,
  CASE WHEN TRY_CAST(toks[19] AS DOUBLE) <> -9 THEN TRY_CAST(toks[19] AS DOUBLE) END AS rn_int,
  CASE WHEN TRY_CAST(toks[20] AS DOUBLE) <> -9 THEN TRY_CAST(toks[20] AS DOUBLE) END AS sd_hr3,
  CASE WHEN TRY_CAST(toks[21] AS DOUBLE) <> -9 THEN TRY_CAST(toks[21] AS DOUBLE) END AS sd_day,
  CASE WHEN TRY_CAST(toks[22] AS DOUBLE) <> -9 THEN TRY_CAST(toks[22] AS DOUBLE) END AS sd_tot,
  CASE WHEN TRY_CAST(toks[23] AS DOUBLE) <> -9 AND TRY_CAST(toks[23] AS DOUBLE) = floor(TRY_CAST(toks[23] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[23] AS DOUBLE) AS INTEGER) END AS wc,
  CASE WHEN TRY_CAST(toks[24] AS DOUBLE) <> -9 AND TRY_CAST(toks[24] AS DOUBLE) = floor(TRY_CAST(toks[24] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[24] AS DOUBLE) AS INTEGER) END AS wp,
  CASE WHEN toks[25] <> '-' AND coalesce(TRY_CAST(toks[25] AS DOUBLE) <> -9, true) THEN toks[25] END AS ww,
  CASE WHEN TRY_CAST(toks[26] AS DOUBLE) <> -9 AND TRY_CAST(toks[26] AS DOUBLE) = floor(TRY_CAST(toks[26] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[26] AS DOUBLE) AS INTEGER) END AS ca_tot,
  CASE WHEN TRY_CAST(toks[27] AS DOUBLE) <> -9 AND TRY_CAST(toks[27] AS DOUBLE) = floor(TRY_CAST(toks[27] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[27] AS DOUBLE) AS INTEGER) END AS ca_mid,
  CASE WHEN TRY_CAST(toks[28] AS DOUBLE) <> -9 AND TRY_CAST(toks[28] AS DOUBLE) = floor(TRY_CAST(toks[28] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[28] AS DOUBLE) AS INTEGER) END AS ch_min,
  CASE WHEN toks[29] <> '-' AND coalesce(TRY_CAST(toks[29] AS DOUBLE) <> -9, true) THEN toks[29] END AS ct,
  CASE WHEN TRY_CAST(toks[30] AS DOUBLE) <> -9 AND TRY_CAST(toks[30] AS DOUBLE) = floor(TRY_CAST(toks[30] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[30] AS DOUBLE) AS INTEGER) END AS ct_top,
  CASE WHEN TRY_CAST(toks[31] AS DOUBLE) <> -9 AND TRY_CAST(toks[31] AS DOUBLE) = floor(TRY_CAST(toks[31] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[31] AS DOUBLE) AS INTEGER) END AS ct_mid,
  CASE WHEN TRY_CAST(toks[32] AS DOUBLE) <> -9 AND TRY_CAST(toks[32] AS DOUBLE) = floor(TRY_CAST(toks[32] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[32] AS DOUBLE) AS INTEGER) END AS ct_low,
  CASE WHEN TRY_CAST(toks[33] AS DOUBLE) <> -9 AND TRY_CAST(toks[33] AS DOUBLE) = floor(TRY_CAST(toks[33] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[33] AS DOUBLE) AS INTEGER) END AS vs,
  CASE WHEN TRY_CAST(toks[34] AS DOUBLE) <> -9 THEN TRY_CAST(toks[34] AS DOUBLE) END AS ss,
  CASE WHEN TRY_CAST(toks[35] AS DOUBLE) <> -9 THEN TRY_CAST(toks[35] AS DOUBLE) END AS si,
  CASE WHEN TRY_CAST(toks[36] AS DOUBLE) <> -9 AND TRY_CAST(toks[36] AS DOUBLE) = floor(TRY_CAST(toks[36] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[36] AS DOUBLE) AS INTEGER) END AS st_gd,
  CASE WHEN TRY_CAST(toks[37] AS DOUBLE) <> -9 THEN TRY_CAST(toks[37] AS DOUBLE) END AS ts,
  CASE WHEN TRY_CAST(toks[38] AS DOUBLE) <> -9 THEN TRY_CAST(toks[38] AS DOUBLE) END AS te_005,
  CASE WHEN TRY_CAST(toks[39] AS DOUBLE) <> -9 THEN TRY_CAST(toks[39] AS DOUBLE) END AS te_01,
  CASE WHEN TRY_CAST(toks[40] AS DOUBLE) <> -9 THEN TRY_CAST(toks[40] AS DOUBLE) END AS te_02,
  CASE WHEN TRY_CAST(toks[41] AS DOUBLE) <> -9 THEN TRY_CAST(toks[41] AS DOUBLE) END AS te_03,
  CASE WHEN TRY_CAST(toks[42] AS DOUBLE) <> -9 AND TRY_CAST(toks[42] AS DOUBLE) = floor(TRY_CAST(toks[42] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[42] AS DOUBLE) AS INTEGER) END AS st_sea,
  CASE WHEN TRY_CAST(toks[43] AS DOUBLE) <> -9 THEN TRY_CAST(toks[43] AS DOUBLE) END AS wh,
  CASE WHEN TRY_CAST(toks[44] AS DOUBLE) <> -9 AND TRY_CAST(toks[44] AS DOUBLE) = floor(TRY_CAST(toks[44] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[44] AS DOUBLE) AS INTEGER) END AS bf,
  CASE WHEN TRY_CAST(toks[45] AS DOUBLE) <> -9 AND TRY_CAST(toks[45] AS DOUBLE) = floor(TRY_CAST(toks[45] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[45] AS DOUBLE) AS INTEGER) END AS ir,
  CASE WHEN TRY_CAST(toks[46] AS DOUBLE) <> -9 AND TRY_CAST(toks[46] AS DOUBLE) = floor(TRY_CAST(toks[46] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(toks[46] AS DOUBLE) AS INTEGER) END AS ix,
  line_id, fetched_at
FROM obs_checked
WHERE reason IS NULL
