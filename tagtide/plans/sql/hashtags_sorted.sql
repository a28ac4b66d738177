-- Hashtag counts ranked by count desc, then hashtag asc (code-point order).
WITH hashtags AS (
  WITH texts AS (
    SELECT seq, ingest_ts, json_extract_string(value, '$.text') AS text
    FROM feed_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.text') = 'VARCHAR'
  ), split AS (
    SELECT seq, ingest_ts,
           CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []
                ELSE string_split(rtrim(text, ' '), ' ') END AS toks
    FROM texts
  ), tokens AS (
    SELECT seq, ingest_ts, CAST(pos - 1 AS BIGINT) AS pos, toks[pos] AS token
    FROM split, range(1, len(toks) + 1) AS r(pos)
  )
  SELECT seq, pos, token, ingest_ts FROM tokens
  WHERE starts_with(token, '#')
    AND regexp_matches(token, '[A-Za-z]')
    AND NOT regexp_matches(token, '[\n\r\x{85}\x{2028}\x{2029}]')
)
, counts AS (SELECT token AS hashtag, COUNT(*) AS n FROM hashtags GROUP BY token)
SELECT hashtag, n, CAST(row_number() OVER (ORDER BY n DESC, hashtag) AS BIGINT) AS rank FROM counts
