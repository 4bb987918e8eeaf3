-- Message texts carried more than once.
SELECT value, count(*) AS copies, min(bus_time) AS first_bus_time, max(bus_time) AS last_bus_time
FROM rsvp_log GROUP BY value HAVING count(*) > 1
