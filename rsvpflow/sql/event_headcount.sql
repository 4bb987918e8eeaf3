-- Expected attendance per event from the latest state.
SELECT event_id, count(*) FILTER (WHERE response = 'yes') AS yes_rsvps,
  count(*) FILTER (WHERE response = 'no') AS no_rsvps,
  count(*) FILTER (WHERE response IS DISTINCT FROM 'yes' AND response IS DISTINCT FROM 'no') AS other_rsvps,
  CAST(coalesce(sum(guests) FILTER (WHERE response = 'yes'), 0) AS BIGINT) AS yes_guests,
  count(*) FILTER (WHERE response = 'yes') + CAST(coalesce(sum(guests) FILTER (WHERE response = 'yes'), 0) AS BIGINT) AS headcount
FROM rsvp_latest WHERE event_id <> '' GROUP BY event_id
