-- uses: chart_classified
SELECT row_id, file_name, loaded_at, line_no, rank, drop_reason AS reason
FROM chart_classified WHERE drop_reason IS NOT NULL
