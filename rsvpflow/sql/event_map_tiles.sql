-- US venue messages and distinct points per tile of every zoom level.
SELECT CAST(z AS INTEGER) AS zoom,
  CAST(least(floor((lon + 180) / 360 * pow(2, z)), pow(2, z) - 1) AS INTEGER) AS x,
  CAST(greatest(0, least(floor((1 - ln(tan(a) + 1 / cos(a)) / pi()) / 2 * pow(2, z)), pow(2, z) - 1)) AS INTEGER) AS y,
  CAST(sum(n) AS BIGINT) AS events_num, count(*) AS points
FROM (SELECT venue_lon + 0.0 AS lon, venue_lat + 0.0 AS lat, radians(greatest(-89, least(89, venue_lat + 0.0))) AS a, count(*) AS n
      FROM rsvp_flat WHERE group_country = 'us' AND venue_id IS NOT NULL
        AND NOT isnan(venue_lon) AND NOT isnan(venue_lat) AND abs(venue_lon) <= 180 AND abs(venue_lat) <= 90
      GROUP BY ALL), range(17) AS zooms(z)
GROUP BY ALL
