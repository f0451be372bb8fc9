-- uses: profile
WITH t AS (
  SELECT market, weather_code, temp_code, track_id, CAST(sum(streams) AS BIGINT) AS total_streams, count(*) AS n_days
  FROM profile WHERE weather_code IS NOT NULL AND temp_code IS NOT NULL
  GROUP BY ALL HAVING sum(streams) IS NOT NULL
)
SELECT market, weather_code, temp_code, CAST(rank AS INTEGER) AS rank, track_id, total_streams, n_days FROM (
  SELECT *, row_number() OVER (PARTITION BY market, weather_code, temp_code ORDER BY total_streams DESC, track_id) AS rank FROM t
) WHERE rank <= 10
