-- Rejected records per arrival day and reason.
SELECT CAST(bus_time AS DATE) AS bus_date, reason, count(*) AS rejected
FROM rsvp_validation WHERE reason IS NOT NULL GROUP BY ALL
