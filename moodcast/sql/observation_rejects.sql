-- uses: obs_checked
SELECT line_id, fetch_id, station, dt, CAST(n_tokens AS INTEGER) AS n_tokens, reason, line
FROM obs_checked WHERE reason IS NOT NULL
