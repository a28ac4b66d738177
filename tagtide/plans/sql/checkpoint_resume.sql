-- The resumed stream emits exactly the sliding-window hashtag counts of the feed.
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
, timed AS (SELECT token, CAST(floor(epoch_us(ingest_ts) / 1000000) AS BIGINT) AS sec FROM hashtags)
, panes AS (SELECT sec - (sec % 5) + 5 AS pane_end, token, COUNT(*) AS n FROM timed GROUP BY ALL)
SELECT CAST(pane_end + 5 * i AS BIGINT) AS window_end, token AS hashtag, CAST(SUM(n) AS BIGINT) AS n
FROM panes, range(0, 60) AS r(i) GROUP BY ALL
