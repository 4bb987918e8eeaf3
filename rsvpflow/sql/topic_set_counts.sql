-- Archived rows per exact event time and topic list.
SELECT substr(event_time, 1, 10) AS event_date, group_topics, count(*) AS num_of_events
FROM rsvp_archive GROUP BY event_time, group_topics
