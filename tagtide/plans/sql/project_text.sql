-- Texts of the feed: lines that are JSON objects whose "text" is a JSON string.
SELECT seq, json_extract_string(value, '$.text') AS text
FROM feed_lines
WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.text') = 'VARCHAR'
