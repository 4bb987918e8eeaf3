-- US messages per arrival batch and venue coordinate pair.
SELECT batch_id, venue_lon + 0.0 AS event_lon, venue_lat + 0.0 AS event_lat, count(*) AS events_num
FROM rsvp_flat WHERE group_country = 'us' AND venue_id IS NOT NULL GROUP BY ALL
