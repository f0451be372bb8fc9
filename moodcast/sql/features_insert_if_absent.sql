-- uses: first_page
SELECT track_id, bpm, danceability, happiness, stored_at FROM track_features
UNION ALL
SELECT p.track_id, p.bpm, p.danceability, p.happiness, p.fetched_at AS stored_at
FROM first_page p WHERE p.track_id NOT IN (SELECT track_id FROM track_features)
