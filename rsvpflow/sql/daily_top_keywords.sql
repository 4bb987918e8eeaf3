-- The ten most frequent keywords of each event day.
SELECT event_date, CAST(rank AS INTEGER) AS rank, keyword, occ_num FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY occ_num DESC, keyword) AS rank
  FROM (SELECT event_date, keyword, count(*) AS occ_num FROM rsvp_keywords GROUP BY event_date, keyword))
WHERE rank <= 10
