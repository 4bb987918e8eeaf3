-- Headcount of each past event on every day before its start, from the answers known by then.
WITH days AS (
  SELECT event_id, CAST(d AS INTEGER) AS days_before, starts_at - to_hours(24 * d) AS as_of
  FROM (SELECT *, unnest(range(1000)) AS d FROM event_calendar) WHERE starts_at - to_hours(24 * d) >= announced_at),
known AS (
  SELECT d.event_id, d.days_before, a.rsvp_id, arg_max({'r': a.response, 'g': a.guests}, (a.answered_at, a.answer_id)) AS last
  FROM days d JOIN rsvp_answers a ON a.event_id = d.event_id AND a.answered_at <= d.as_of GROUP BY ALL)
SELECT d.event_id, d.days_before, d.as_of, count(*) FILTER (WHERE last.r = 'yes') AS yes_rsvps,
  CAST(coalesce(sum(1 + coalesce(last.g, 0)) FILTER (WHERE last.r = 'yes'), 0) AS BIGINT) AS headcount
FROM days d LEFT JOIN known k ON k.event_id = d.event_id AND k.days_before = d.days_before GROUP BY ALL
