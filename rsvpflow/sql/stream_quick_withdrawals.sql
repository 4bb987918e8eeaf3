-- A "no" directly after a "yes" of the same RSVP that came at most an hour earlier.
SELECT bus_partition, bus_offset, id, b.event_id AS event_id, b.bus_time AS yes_time, bus_time AS no_time, CAST(1 + b.guests AS BIGINT) AS places
FROM (SELECT *, lag({'bus_time': bus_time, 'response': response, 'guests': guests, 'event_id': event_id})
        OVER (PARTITION BY id ORDER BY bus_time, bus_partition, bus_offset) AS b FROM rsvp_flat)
WHERE response = 'no' AND b.response = 'yes' AND bus_time - b.bus_time <= INTERVAL 1 HOUR
