-- Valid messages that arrived more than an hour after their mtime.
SELECT bus_partition, bus_offset, id, mtime_ts, bus_time, lateness_ms FROM (
  SELECT *, CAST(mtime AS TIMESTAMPTZ) AS mtime_ts,
         epoch_ms(bus_time) - epoch_ms(CAST(mtime AS TIMESTAMPTZ)) AS lateness_ms
  FROM rsvp_flat WHERE mtime <> '')
WHERE lateness_ms > 3600000
