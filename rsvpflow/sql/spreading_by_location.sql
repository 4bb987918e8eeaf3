-- Stored per-batch venue counts summed per coordinate pair.
SELECT event_lon + 0.0 AS event_lon, event_lat + 0.0 AS event_lat,
       CAST(coalesce(sum(events_num), 0) AS BIGINT) AS total_events, count(*) AS batches
FROM (
  SELECT try_cast(event_lon AS DOUBLE) AS event_lon, try_cast(event_lat AS DOUBLE) AS event_lat,
         CASE WHEN regexp_full_match(events_num, '[+-]?[0-9]+') THEN try_cast(events_num AS INTEGER) END AS events_num
  FROM spreading_cells)
WHERE event_lon IS NOT NULL AND event_lat IS NOT NULL
GROUP BY ALL
