-- Per member: RSVPs, yes answers and distinct events.
SELECT mem_id, count(*) AS rsvps, count(*) FILTER (WHERE response = 'yes') AS yes_rsvps,
  count(DISTINCT nullif(event_id, '')) AS events
FROM rsvp_latest WHERE mem_id <> '' GROUP BY mem_id
