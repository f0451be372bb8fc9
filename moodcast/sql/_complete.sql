SELECT track_id, CAST(bpm AS INTEGER) AS bpm, CAST(danceability AS INTEGER) AS danceability,
  CAST(happiness AS INTEGER) AS happiness
FROM track_features WHERE bpm IS NOT NULL AND danceability IS NOT NULL AND happiness IS NOT NULL
