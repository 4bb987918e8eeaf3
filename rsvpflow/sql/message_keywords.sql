-- Keyword occurrences of every valid message.
SELECT bus_partition, bus_offset, CAST(position AS INTEGER) AS position, keyword, event_date FROM rsvp_keywords
