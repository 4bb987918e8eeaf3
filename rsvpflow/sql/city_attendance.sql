-- RSVPs and expected guests per group location.
SELECT group_country, group_state, group_city, count(*) AS rsvps,
  count(*) FILTER (WHERE response = 'yes') AS yes_rsvps,
  CAST(coalesce(sum(guests) FILTER (WHERE response = 'yes'), 0) AS BIGINT) AS yes_guests
FROM rsvp_latest GROUP BY ALL
