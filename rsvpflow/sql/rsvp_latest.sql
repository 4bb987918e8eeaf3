-- Latest state per RSVP id: each field from the last-arriving row where it is not NULL.
SELECT id,
  arg_max(mtime, (bus_time, bus_partition, bus_offset)) FILTER (WHERE mtime IS NOT NULL) AS mtime,
  arg_max(response, (bus_time, bus_partition, bus_offset)) FILTER (WHERE response IS NOT NULL) AS response,
  arg_max(guests, (bus_time, bus_partition, bus_offset)) FILTER (WHERE guests IS NOT NULL) AS guests,
  arg_max(visibility, (bus_time, bus_partition, bus_offset)) FILTER (WHERE visibility IS NOT NULL) AS visibility,
  arg_max(venue_id, (bus_time, bus_partition, bus_offset)) FILTER (WHERE venue_id IS NOT NULL) AS venue_id,
  arg_max(venue_name, (bus_time, bus_partition, bus_offset)) FILTER (WHERE venue_name IS NOT NULL) AS venue_name,
  arg_max(venue_lon, (bus_time, bus_partition, bus_offset)) FILTER (WHERE venue_lon IS NOT NULL) AS venue_lon,
  arg_max(venue_lat, (bus_time, bus_partition, bus_offset)) FILTER (WHERE venue_lat IS NOT NULL) AS venue_lat,
  arg_max(event_id, (bus_time, bus_partition, bus_offset)) FILTER (WHERE event_id IS NOT NULL) AS event_id,
  arg_max(event_name, (bus_time, bus_partition, bus_offset)) FILTER (WHERE event_name IS NOT NULL) AS event_name,
  arg_max(event_time, (bus_time, bus_partition, bus_offset)) FILTER (WHERE event_time IS NOT NULL) AS event_time,
  arg_max(event_url, (bus_time, bus_partition, bus_offset)) FILTER (WHERE event_url IS NOT NULL) AS event_url,
  arg_max(mem_id, (bus_time, bus_partition, bus_offset)) FILTER (WHERE mem_id IS NOT NULL) AS mem_id,
  arg_max(mem_name, (bus_time, bus_partition, bus_offset)) FILTER (WHERE mem_name IS NOT NULL) AS mem_name,
  arg_max(group_id, (bus_time, bus_partition, bus_offset)) FILTER (WHERE group_id IS NOT NULL) AS group_id,
  arg_max(group_name, (bus_time, bus_partition, bus_offset)) FILTER (WHERE group_name IS NOT NULL) AS group_name,
  arg_max(group_topics, (bus_time, bus_partition, bus_offset)) FILTER (WHERE group_topics IS NOT NULL) AS group_topics,
  arg_max(group_lon, (bus_time, bus_partition, bus_offset)) FILTER (WHERE group_lon IS NOT NULL) AS group_lon,
  arg_max(group_lat, (bus_time, bus_partition, bus_offset)) FILTER (WHERE group_lat IS NOT NULL) AS group_lat,
  arg_max(group_city, (bus_time, bus_partition, bus_offset)) FILTER (WHERE group_city IS NOT NULL) AS group_city,
  arg_max(group_state, (bus_time, bus_partition, bus_offset)) FILTER (WHERE group_state IS NOT NULL) AS group_state,
  arg_max(group_country, (bus_time, bus_partition, bus_offset)) FILTER (WHERE group_country IS NOT NULL) AS group_country,
  count(*) AS updates,
  max(bus_time) AS last_bus_time
FROM rsvp_flat
GROUP BY id
