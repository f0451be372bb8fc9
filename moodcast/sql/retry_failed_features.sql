-- uses: pagefeat
SELECT DISTINCT track_id, date FROM fetch_failures
WHERE track_id NOT IN (SELECT track_id FROM track_features)
  AND track_id NOT IN (SELECT track_id FROM pagefeat)
