-- Most frequent keyword per group country and event day.
WITH keys AS (SELECT DISTINCT group_country, substr(event_time, 1, 10) AS event_date FROM rsvp_flat),
counts AS (SELECT group_country, event_date, keyword, count(*) AS occ_num FROM rsvp_keywords GROUP BY ALL),
best AS (SELECT * FROM counts
         QUALIFY row_number() OVER (PARTITION BY group_country, event_date ORDER BY occ_num DESC, keyword) = 1)
SELECT k.group_country, k.event_date, coalesce(b.keyword, '') AS hot_topic, CAST(coalesce(b.occ_num, 0) AS BIGINT) AS occ_num
FROM keys k LEFT JOIN best b
  ON k.event_date IS NOT DISTINCT FROM b.event_date AND k.group_country IS NOT DISTINCT FROM b.group_country
