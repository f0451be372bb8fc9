SELECT strftime(fetched_at, '%Y%m%d') AS fetch_day, status, count(*) AS n_attempts,
  count(DISTINCT track_id) AS n_tracks, count(html) AS n_with_html
FROM track_pages GROUP BY ALL
