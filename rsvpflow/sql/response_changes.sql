-- Answer changes of every RSVP with two or more messages.
SELECT id, count(*) AS messages, CAST(sum(CASE WHEN prev IS NOT NULL AND prev <> response THEN 1 ELSE 0 END) AS BIGINT) AS changes,
  arg_min(response, (bus_time, bus_partition, bus_offset)) AS first_response,
  arg_max(response, (bus_time, bus_partition, bus_offset)) AS last_response
FROM (SELECT *, lag(response) OVER (PARTITION BY id ORDER BY bus_time, bus_partition, bus_offset) AS prev FROM rsvp_flat)
GROUP BY id HAVING count(*) >= 2
