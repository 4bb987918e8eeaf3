-- Country spellings differing only by ASCII case or surrounding spaces.
WITH s AS (
  SELECT group_country, translate(trim(group_country, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normalized,
         count(*) AS messages
  FROM rsvp_flat WHERE group_country IS NOT NULL GROUP BY group_country)
SELECT group_country, normalized, messages FROM s
WHERE normalized IN (SELECT normalized FROM s GROUP BY normalized HAVING count(*) > 1)
