-- uses: chart_classified
SELECT market, dt, rank_int AS rank,
  CASE WHEN uri IS NULL OR uri = '' THEN NULL
       WHEN starts_with(uri, 'spotify:track:') THEN substr(uri, 15)
       ELSE uri END AS track_id,
  artist_names, track_name,
  CASE WHEN regexp_full_match(trim(days_on_chart), '[+-]?[0-9]+') THEN TRY_CAST(trim(days_on_chart) AS INTEGER) END AS days_on_chart,
  CASE WHEN regexp_full_match(trim(streams), '[+-]?[0-9]+') THEN TRY_CAST(trim(streams) AS BIGINT) END AS streams,
  loaded_at, previous_rank
FROM chart_classified WHERE drop_reason IS NULL
