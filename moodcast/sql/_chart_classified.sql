-- uses: chart_keyed
SELECT *,
  CASE
    WHEN dt IS NULL THEN 'file_name'
    WHEN loaded_at < latest_loaded_at THEN 'superseded'
    WHEN rank_int IS NULL THEN 'rank'
    WHEN line_no > min(line_no) OVER (PARTITION BY file_name, loaded_at, rank_int) THEN 'duplicate_rank'
  END AS drop_reason
FROM chart_keyed
