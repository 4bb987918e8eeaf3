-- The exported keyed state as typed flat records.
SELECT row_key AS id, basic_info.mtime AS mtime, basic_info.response AS response,
  CASE WHEN regexp_full_match(basic_info.guests, '[+-]?[0-9]+') THEN try_cast(basic_info.guests AS INTEGER) END AS guests,
  basic_info.visibility AS visibility, venue.id AS venue_id, venue.name AS venue_name,
  try_cast(venue.lon AS DOUBLE) AS venue_lon, try_cast(venue.lat AS DOUBLE) AS venue_lat,
  event.id AS event_id, event.name AS event_name, event.time AS event_time, event.url AS event_url,
  member.id AS mem_id, member.name AS mem_name, grp.id AS group_id, grp.name AS group_name,
  grp.topics AS group_topics, try_cast(grp.lon AS DOUBLE) AS group_lon, try_cast(grp.lat AS DOUBLE) AS group_lat,
  grp.city AS group_city, grp.state AS group_state, grp.country AS group_country
FROM rsvp_cells
