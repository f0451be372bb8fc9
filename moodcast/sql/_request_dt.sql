SELECT *,
  strftime(coalesce(
    CASE WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ds, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(ds, '[0-9]{8}') THEN try_strptime(ds, '%Y%m%d') END), '%Y%m%d') AS dt
FROM rec_requests
