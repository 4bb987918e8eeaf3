-- Member sessions separated by more than 30 minutes of silence.
WITH r AS (
  SELECT mem_id, id, bus_time,
         CASE WHEN epoch_us(bus_time) - epoch_us(lag(bus_time) OVER (PARTITION BY mem_id ORDER BY bus_time)) > 1800000000
              THEN 1 ELSE 0 END AS new
  FROM rsvp_flat WHERE mem_id <> ''),
s AS (SELECT *, sum(new) OVER (PARTITION BY mem_id ORDER BY bus_time ROWS UNBOUNDED PRECEDING) AS session FROM r)
SELECT mem_id, min(bus_time) AS session_start, max(bus_time) AS session_end, count(*) AS messages, count(DISTINCT id) AS rsvps
FROM s GROUP BY mem_id, session
