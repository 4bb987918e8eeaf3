-- Keyword occurrences of every archived row.
SELECT batch_dir, event_time, substr(event_time, 1, 10) AS event_date, unnest(list_filter(
    list_transform(regexp_split_to_array(group_topics, ',|[ \t\n\x0B\f\r]+'),
                   lambda p: regexp_replace(p, '^[\x00-\x20\x7F]+|[\x00-\x20\x7F]+$', '', 'g')),
    lambda p: regexp_full_match(p, '[A-Za-z0-9_]+') AND lower(p) <> 'and')) AS keyword
FROM rsvp_archive
