-- uses: obs_accepted
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY stn, tm ORDER BY fetched_at DESC, line_id DESC) AS rn_
  FROM obs_accepted
) WHERE rn_ = 1
