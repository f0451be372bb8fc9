-- uses: pagefeat
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY fetched_at, page_id) AS rn_ FROM pagefeat
) WHERE rn_ = 1
