SELECT page_id, track_id, fetched_at,
  CASE WHEN regexp_matches(html, '<h3[^>]*>([^<]*)</h3>\s*<span[^>]*>BPM</span>')
    AND regexp_full_match(trim(regexp_extract(html, '<h3[^>]*>([^<]*)</h3>\s*<span[^>]*>BPM</span>', 1)), '[+-]?[0-9]+')
    THEN TRY_CAST(trim(regexp_extract(html, '<h3[^>]*>([^<]*)</h3>\s*<span[^>]*>BPM</span>', 1)) AS BIGINT) END AS bpm,
  (SELECT CASE WHEN regexp_full_match(trim(regexp_extract(c, 'class="ant-progress-text"[^>]*title="([^"]*)"', 1)), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(regexp_extract(c, 'class="ant-progress-text"[^>]*title="([^"]*)"', 1)) AS BIGINT) END
   FROM (SELECT list_filter(string_split_regex(html, '<div[^>]*class="c _1MCwQ"[^>]*>')[2:],
          lambda x: lower(regexp_extract(x, '<span>([^<]*)</span>', 1)) = 'danceability')[1] AS c)) AS danceability,
  (SELECT CASE WHEN regexp_full_match(trim(regexp_extract(c, 'class="ant-progress-text"[^>]*title="([^"]*)"', 1)), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(regexp_extract(c, 'class="ant-progress-text"[^>]*title="([^"]*)"', 1)) AS BIGINT) END
   FROM (SELECT list_filter(string_split_regex(html, '<div[^>]*class="c _1MCwQ"[^>]*>')[2:],
          lambda x: lower(regexp_extract(x, '<span>([^<]*)</span>', 1)) = 'happiness')[1] AS c)) AS happiness,
  regexp_matches(html, '<div[^>]*class="c _1MCwQ"') OR regexp_matches(html, '<span[^>]*>BPM</span>') AS has_cards
FROM track_pages WHERE status = 200 AND html IS NOT NULL
