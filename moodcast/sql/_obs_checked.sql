-- uses: obs_lines
SELECT *, len(toks) AS n_tokens,
  CASE
    WHEN len(toks) <> 46 THEN 'width'
    WHEN NOT regexp_full_match(toks[1], '[0-9]{12}') THEN 'key'
    WHEN NOT regexp_full_match(toks[2], '[+-]?[0-9]+(\.0+)?') THEN 'key'
    WHEN TRY_CAST(toks[2] AS DOUBLE) = -9 THEN 'key'
  END AS reason
FROM obs_lines
