-- US messages per arrival hour and venue coordinate pair.
SELECT make_timestamp(CAST(floor(epoch_us(bus_time) / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
       venue_lon + 0.0 AS event_lon, venue_lat + 0.0 AS event_lat, count(*) AS events_num
FROM rsvp_flat WHERE group_country = 'us' AND venue_id IS NOT NULL GROUP BY ALL
