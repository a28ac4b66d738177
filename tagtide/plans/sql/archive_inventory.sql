-- One row per archive directory: kind, time from its name, distinct part files and lines.
WITH d AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, path FROM archive_lines
)
SELECT dir,
       starts_with(regexp_extract(dir, '([^/]*)$', 1), 'tweets_pack_') AS is_pack,
       TRY_CAST(regexp_extract(dir, '_([^_]*)$', 1) AS BIGINT) AS dir_ms,
       CAST(COUNT(DISTINCT path) AS BIGINT) AS files,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM d GROUP BY dir
