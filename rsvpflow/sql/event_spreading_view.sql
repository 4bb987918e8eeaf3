-- Stored venue-count cells, typed.
SELECT row_key AS rowkey, try_cast(event_lon AS DOUBLE) AS event_lon, try_cast(event_lat AS DOUBLE) AS event_lat,
       CASE WHEN regexp_full_match(events_num, '[+-]?[0-9]+') THEN try_cast(events_num AS INTEGER) END AS events_num
FROM spreading_cells
