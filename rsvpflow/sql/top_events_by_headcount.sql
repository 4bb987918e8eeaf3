-- The 100 events with the largest expected attendance.
SELECT CAST(row_number() OVER (ORDER BY headcount DESC, event_id) AS INTEGER) AS rank, event_id, headcount, yes_rsvps
FROM (
  SELECT event_id, count(*) FILTER (WHERE response = 'yes') AS yes_rsvps,
    count(*) FILTER (WHERE response = 'yes') + CAST(coalesce(sum(guests) FILTER (WHERE response = 'yes'), 0) AS BIGINT) AS headcount
  FROM rsvp_latest WHERE event_id <> '' GROUP BY event_id)
ORDER BY headcount DESC, event_id LIMIT 100
