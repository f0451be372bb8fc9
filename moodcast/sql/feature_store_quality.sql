SELECT CAST((bpm IS NULL)::INT + (danceability IS NULL)::INT + (happiness IS NULL)::INT AS INTEGER) AS n_missing,
  count(*) AS n_tracks,
  count(*) FILTER (WHERE bpm IS NULL) AS bpm_null,
  count(*) FILTER (WHERE danceability IS NULL) AS danceability_null,
  count(*) FILTER (WHERE happiness IS NULL) AS happiness_null,
  min(stored_at) AS first_stored_at, max(stored_at) AS last_stored_at
FROM track_features GROUP BY 1
