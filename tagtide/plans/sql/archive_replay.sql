-- One extract message per archive line, the line encoded as UTF-8.
SELECT path, line_no, 'extract' AS routing_key, encode(value) AS value FROM archive_lines
