-- The new pack holds exactly the archive's lines, repeats included.
SELECT value FROM archive_lines
