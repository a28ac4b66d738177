-- Tokens of feed texts whose first character is '#'.
WITH texts AS (
  SELECT seq, json_extract_string(value, '$.text') AS text
  FROM feed_lines
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.text') = 'VARCHAR'
), split AS (
  SELECT seq,
         CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks
  FROM texts
)
SELECT seq, CAST(pos - 1 AS BIGINT) AS pos, toks[pos] AS token
FROM split, range(1, len(toks) + 1) AS r(pos)
WHERE starts_with(toks[pos], '#')
