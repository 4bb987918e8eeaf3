-- The five best-attended upcoming events of each member's groups that the member hasn't answered.
WITH events AS (
  SELECT event_id, max(CAST(nullif(event_time, '') AS TIMESTAMPTZ)) AS starts_at,
    count(*) FILTER (WHERE response = 'yes') + CAST(coalesce(sum(guests) FILTER (WHERE response = 'yes'), 0) AS BIGINT) AS headcount
  FROM rsvp_latest WHERE event_id <> '' GROUP BY event_id),
candidates AS (
  SELECT DISTINCT m.mem_id, e.event_id, e.starts_at, e.headcount
  FROM rsvp_latest m JOIN rsvp_latest g ON g.group_id = m.group_id JOIN events e ON e.event_id = g.event_id
  WHERE m.mem_id <> '' AND m.group_id <> '' AND e.starts_at > (SELECT max(bus_time) FROM rsvp_log)
    AND NOT EXISTS (FROM rsvp_latest a WHERE a.mem_id = m.mem_id AND a.event_id = e.event_id))
SELECT mem_id, CAST(row_number() OVER (PARTITION BY mem_id ORDER BY headcount DESC, event_id) AS INTEGER) AS rank, event_id, starts_at, headcount
FROM candidates QUALIFY rank <= 5
