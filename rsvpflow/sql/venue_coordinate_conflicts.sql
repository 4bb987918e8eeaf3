-- Venue ids seen at two or more distinct coordinate pairs.
SELECT venue_id, count(DISTINCT (venue_lon + 0.0, venue_lat + 0.0)) AS pairs, count(*) AS messages
FROM rsvp_flat WHERE venue_id <> '' GROUP BY venue_id
HAVING count(DISTINCT (venue_lon + 0.0, venue_lat + 0.0)) >= 2
