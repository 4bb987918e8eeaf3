-- Per group: messages, distinct RSVPs, members and events.
SELECT group_id, count(*) AS messages, count(DISTINCT id) AS rsvps,
  count(DISTINCT nullif(mem_id, '')) AS members, count(DISTINCT nullif(event_id, '')) AS events
FROM rsvp_flat WHERE group_id <> '' GROUP BY group_id
