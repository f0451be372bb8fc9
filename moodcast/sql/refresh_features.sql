-- uses: chart, first_page
WITH work AS (
  SELECT track_id, max(dt) AS date FROM chart
  WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track_features)
  GROUP BY track_id
)
SELECT w.track_id, CASE WHEN p.page_id IS NOT NULL THEN 'stored' ELSE 'failed' END AS outcome,
  p.bpm, p.danceability, p.happiness, p.page_id, w.date
FROM work w LEFT JOIN first_page p ON p.track_id = w.track_id
