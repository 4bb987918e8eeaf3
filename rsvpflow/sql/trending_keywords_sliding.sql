-- Top five keywords of one-hour arrival windows sliding every ten minutes.
WITH slots AS (
  SELECT CAST(floor(epoch_us(bus_time) / 600000000) AS BIGINT) AS slot, keyword FROM rsvp_keywords
), win AS (
  SELECT slot - o AS start_slot, keyword FROM slots, range(0, 6) t(o)
), counts AS (
  SELECT make_timestamp(start_slot * 600000000) AS window_start, keyword, count(*) AS occ_num FROM win GROUP BY ALL
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, keyword, occ_num FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY occ_num DESC, keyword) AS rank FROM counts)
WHERE rank <= 5
