-- Coordinate pairs whose stored counts differ from the archived messages, batches archived twice counted once.
WITH whole AS (
  SELECT line, batch_dir, count(*) AS copies, CAST(regexp_extract(batch_dir, '^rsvps-([0-9]+)$', 1) AS BIGINT) AS ms
  FROM archive_lines WHERE len(line) - len(replace(line, chr(9), '')) = 22 AND regexp_full_match(batch_dir, 'rsvps-[0-9]+') GROUP BY ALL),
kept AS (SELECT string_split(line, chr(9)) AS p, arg_min(copies, (ms, batch_dir)) AS copies FROM whole GROUP BY line),
archived AS (
  SELECT try_cast(p[8] AS DOUBLE) + 0.0 AS event_lon, try_cast(p[9] AS DOUBLE) + 0.0 AS event_lat, copies AS n
  FROM kept WHERE p[23] = 'us' AND p[6] NOT IN ('null', '\N')),
stored AS (
  SELECT try_cast(event_lon AS DOUBLE) + 0.0 AS event_lon, try_cast(event_lat AS DOUBLE) + 0.0 AS event_lat, try_cast(events_num AS INTEGER) AS n
  FROM spreading_cells),
sums AS (
  SELECT event_lon, event_lat, CAST(coalesce(sum(n) FILTER (WHERE s), 0) AS BIGINT) AS stored, CAST(coalesce(sum(n) FILTER (WHERE NOT s), 0) AS BIGINT) AS archived
  FROM (SELECT *, true AS s FROM stored UNION ALL SELECT *, false FROM archived)
  WHERE event_lon IS NOT NULL AND event_lat IS NOT NULL GROUP BY ALL)
SELECT *, stored - archived AS difference FROM sums WHERE stored <> archived
