-- Non-skipped payload lines with their white-space tokens.
SELECT line_id, fetch_id, station, dt, fetched_at, line,
  string_split_regex(trim(regexp_replace(line, '[\t\r\n\f]', ' ', 'g')), ' +') AS toks
FROM weather_lines
WHERE line IS NOT NULL
  AND NOT regexp_full_match(line, '[ \t\r\n\f]*')
  AND NOT starts_with(line, '#')
