-- Most frequent keyword per event day; ('', 0) for a day without keywords.
WITH days AS (SELECT DISTINCT substr(event_time, 1, 10) AS event_date FROM rsvp_flat),
counts AS (SELECT event_date, keyword, count(*) AS occ_num FROM rsvp_keywords GROUP BY ALL),
best AS (SELECT event_date, keyword, occ_num FROM counts
         QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY occ_num DESC, keyword) = 1)
SELECT d.event_date, coalesce(b.keyword, '') AS hot_topic, CAST(coalesce(b.occ_num, 0) AS BIGINT) AS occ_num
FROM days d LEFT JOIN best b ON d.event_date IS NOT DISTINCT FROM b.event_date
