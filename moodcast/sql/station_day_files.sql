-- uses: obs
SELECT 'weather_raw-' || dt || '.csv' AS file_name, * EXCLUDE (line_id, fetched_at) FROM obs WHERE stn = 108
