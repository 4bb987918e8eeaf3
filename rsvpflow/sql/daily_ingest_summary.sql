-- Daily operations summary of the bus.
WITH v AS (
  SELECT *, CAST(bus_time AS DATE) AS bus_date,
         row_number() OVER (PARTITION BY value ORDER BY bus_time, bus_partition, bus_offset) > 1 AS is_resent
  FROM rsvp_validation)
SELECT v.bus_date, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       coalesce(any_value(d.n), 0) AS distinct_ids,
       count(*) FILTER (WHERE is_resent) AS resent
FROM v LEFT JOIN (SELECT CAST(bus_time AS DATE) AS bus_date, count(DISTINCT id) AS n FROM rsvp_flat GROUP BY ALL) d
  ON v.bus_date = d.bus_date
GROUP BY v.bus_date
