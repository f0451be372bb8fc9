SELECT r.*,
  CASE WHEN d IS NOT NULL THEN regexp_extract(file_name, '^charts/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) END AS market,
  strftime(d, '%Y%m%d') AS dt,
  CASE WHEN regexp_full_match(trim(rank), '[0-9]+') AND TRY_CAST(trim(rank) AS INTEGER) > 0
    THEN TRY_CAST(trim(rank) AS INTEGER) END AS rank_int,
  max(loaded_at) OVER (PARTITION BY file_name) AS latest_loaded_at
FROM (
  SELECT *, CASE WHEN regexp_full_match(file_name, 'charts/[^/]+/[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv')
    THEN try_strptime(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1), '%Y-%m-%d') END AS d
  FROM chart_rows
) r
