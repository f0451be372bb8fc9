SELECT track_id, date, count(*) AS n_entries,
  coalesce(regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL, false) AS date_ok
FROM fetch_failures GROUP BY track_id, date
