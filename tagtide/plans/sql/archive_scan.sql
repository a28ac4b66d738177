-- Scanning the archive returns every line of every part file with its position.
SELECT path, line_no, value FROM archive_lines
