-- US venue counts per archive folder.
SELECT batch_dir, try_cast(venue_lon AS DOUBLE) + 0.0 AS event_lon, try_cast(venue_lat AS DOUBLE) + 0.0 AS event_lat,
       count(*) AS events_num
FROM rsvp_archive WHERE group_country = 'us' AND venue_id IS NOT NULL GROUP BY ALL
