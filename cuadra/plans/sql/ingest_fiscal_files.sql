-- One fiscal file per UUID from the folder listing: earliest modification time, then smallest path.
WITH f AS (
  SELECT path, modification_time, length, content, regexp_extract(path, '([^/]*)$', 1) AS base FROM fiscal_files),
x AS (
  SELECT upper(trim(substr(base, 1, length(base) - 4), ' 	
')) AS uuid, path, modification_time, length, content
  FROM f WHERE suffix(base, '.xml'))
SELECT uuid, path, modification_time, length, content FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY modification_time, path) AS rn FROM x) WHERE rn = 1
