-- A written chunk read back holds exactly the lines written.
SELECT value FROM feed_lines
