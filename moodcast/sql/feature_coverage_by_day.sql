-- uses: chart
WITH t AS (SELECT DISTINCT market, dt, track_id FROM chart WHERE track_id IS NOT NULL)
SELECT t.market, t.dt, count(*) AS n_tracks,
  count(f.track_id) AS n_stored,
  count(*) FILTER (WHERE f.bpm IS NOT NULL AND f.danceability IS NOT NULL AND f.happiness IS NOT NULL) AS n_complete,
  (count(*) FILTER (WHERE f.bpm IS NOT NULL AND f.danceability IS NOT NULL AND f.happiness IS NOT NULL)) / count(*) AS complete_share
FROM t LEFT JOIN track_features f ON f.track_id = t.track_id
GROUP BY t.market, t.dt
