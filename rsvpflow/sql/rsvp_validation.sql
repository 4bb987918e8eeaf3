-- Validation of every bus record: the parsed object j (NULL when the text is
-- not exactly one JSON object), the last value of every key the jobs read
-- (a repeated key takes its last value), and the first failing reason.
WITH b AS (
  SELECT bus_partition, bus_offset, bus_time, value,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM rsvp_log
), top AS (
  SELECT *, list_zip(json_keys(j), json_extract(j, '$.*')) AS kv FROM b
), top_values AS (
  SELECT *,
    list_filter(kv, lambda x: x[1] = 'rsvp_id')[-1][2] AS v_rsvp_id,
    list_filter(kv, lambda x: x[1] = 'mtime')[-1][2] AS v_mtime,
    list_filter(kv, lambda x: x[1] = 'response')[-1][2] AS v_response,
    list_filter(kv, lambda x: x[1] = 'guests')[-1][2] AS v_guests,
    list_filter(kv, lambda x: x[1] = 'visibility')[-1][2] AS v_visibility,
    list_filter(kv, lambda x: x[1] = 'event')[-1][2] AS v_event,
    list_filter(kv, lambda x: x[1] = 'member')[-1][2] AS v_member,
    list_filter(kv, lambda x: x[1] = 'group')[-1][2] AS v_group,
    list_filter(kv, lambda x: x[1] = 'venue')[-1][2] AS v_venue
  FROM top
), blocks AS (
  SELECT *,
    CASE WHEN json_type(v_event) = 'OBJECT' THEN list_zip(json_keys(v_event), json_extract(v_event, '$.*')) END AS ev,
    CASE WHEN json_type(v_member) = 'OBJECT' THEN list_zip(json_keys(v_member), json_extract(v_member, '$.*')) END AS mem,
    CASE WHEN json_type(v_group) = 'OBJECT' THEN list_zip(json_keys(v_group), json_extract(v_group, '$.*')) END AS grp,
    CASE WHEN json_type(v_venue) = 'OBJECT' THEN list_zip(json_keys(v_venue), json_extract(v_venue, '$.*')) END AS ven
  FROM top_values
), fields AS (
  SELECT *,
    json_extract_string(v_guests, '$') AS g_txt,
    json_extract_string(v_mtime, '$') AS mt_txt,
    json_extract_string(list_filter(ev, lambda x: x[1] = 'time')[-1][2], '$') AS et_txt,
    list_filter(grp, lambda x: x[1] = 'group_topics')[-1][2] AS v_topics
  FROM blocks
), checked AS (
  SELECT *,
    CASE WHEN json_type(v_topics) = 'ARRAY' THEN
      list_bool_or([coalesce(json_type(list_filter(list_zip(json_keys(t), json_extract(t, '$.*')),
                                                   lambda x: x[1] = 'topic_name')[-1][2]), 'NULL') <> 'VARCHAR'
                    FOR t IN json_extract(v_topics, '$[*]')]) END AS bad_topic
  FROM fields
)
SELECT *,
  CASE
    WHEN j IS NULL THEN 'malformed'
    WHEN json_extract_string(v_rsvp_id, '$') IS NULL THEN 'missing_id'
    WHEN g_txt IS NOT NULL AND NOT (regexp_full_match(g_txt, '[+-]?[0-9]+') AND try_cast(g_txt AS INTEGER) IS NOT NULL)
      THEN 'bad_guests'
    WHEN (mt_txt IS NOT NULL AND mt_txt <> '' AND NOT coalesce(regexp_full_match(mt_txt, '[+-]?[0-9]+')
              AND try_cast(mt_txt AS BIGINT) BETWEEN -62135596800000 AND 253402300799999, false))
      OR (et_txt IS NOT NULL AND et_txt <> '' AND NOT coalesce(regexp_full_match(et_txt, '[+-]?[0-9]+')
              AND try_cast(et_txt AS BIGINT) BETWEEN -62135596800000 AND 253402300799999, false))
      THEN 'bad_time'
    WHEN coalesce(bad_topic, false) THEN 'bad_topic'
  END AS reason
FROM checked
