-- Validity and first failing reason of every bus record.
SELECT bus_partition, bus_offset, reason IS NULL AS valid, reason FROM rsvp_validation
