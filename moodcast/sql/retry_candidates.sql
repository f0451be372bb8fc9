SELECT track_id, date, count(*) AS n_entries FROM fetch_failures
WHERE track_id NOT IN (SELECT track_id FROM track_features)
GROUP BY track_id, date
