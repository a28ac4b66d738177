-- Device of every JSON object line whose source is a string: first of android, iphone, web it contains.
SELECT seq, CASE WHEN contains(lower(json_extract_string(value, '$.source')), 'android') THEN 'android'
              WHEN contains(lower(json_extract_string(value, '$.source')), 'iphone') THEN 'iphone'
              WHEN contains(lower(json_extract_string(value, '$.source')), 'web') THEN 'web' ELSE '' END AS device
FROM feed_lines
WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.source') = 'VARCHAR'
