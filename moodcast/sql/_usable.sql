-- uses: profile
SELECT * FROM profile
WHERE weather_code IS NOT NULL AND temp_code IS NOT NULL
  AND bpm IS NOT NULL AND danceability IS NOT NULL AND happiness IS NOT NULL
