WITH l AS (
  SELECT file_name, loaded_at, count(*) AS n_rows,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(rank), '[0-9]+') AND TRY_CAST(trim(rank) AS INTEGER) > 0, false)) AS n_header,
    count(*) FILTER (WHERE uri IS NULL OR uri = '') AS n_null_track,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(streams), '[+-]?[0-9]+'), false)) AS n_bad_streams
  FROM chart_rows GROUP BY file_name, loaded_at
)
SELECT file_name, loaded_at, n_rows, n_header, n_null_track, n_bad_streams,
  loaded_at = max(loaded_at) OVER (PARTITION BY file_name) AS is_latest,
  count(*) OVER (PARTITION BY file_name) AS n_loads
FROM l
