-- Keyword occurrences of every flat record, numbered from 1 in order of appearance.
SELECT bus_partition, bus_offset, bus_time, event_time, group_country,
       substr(event_time, 1, 10) AS event_date, k.keyword, k.position
FROM rsvp_flat,
  LATERAL (
    SELECT unnest(kw) AS keyword, unnest(range(1, len(kw) + 1)) AS position
    FROM (SELECT list_filter(
            list_transform(regexp_split_to_array(group_topics, ',|[ \t\n\x0B\f\r]+'),
                           lambda p: regexp_replace(p, '^[\x00-\x20\x7F]+|[\x00-\x20\x7F]+$', '', 'g')),
            lambda p: regexp_full_match(p, '[A-Za-z0-9_]+') AND lower(p) <> 'and') AS kw)
  ) k
