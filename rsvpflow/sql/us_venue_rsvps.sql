-- Messages of US groups that name a venue.
SELECT bus_partition, bus_offset, batch_id, id, venue_id, venue_lon, venue_lat
FROM rsvp_flat WHERE group_country = 'us' AND venue_id IS NOT NULL
