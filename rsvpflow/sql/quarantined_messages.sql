-- Every rejected bus record with its reason and raw text.
SELECT bus_partition, bus_offset, bus_time, reason, value FROM rsvp_validation WHERE reason IS NOT NULL
