-- Compacting then replaying delivers exactly the archive's lines.
SELECT value AS text FROM archive_lines
