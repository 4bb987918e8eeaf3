-- Flat records of the valid bus messages, one row per valid record.
SELECT bus_partition, bus_offset, bus_time,
  CAST(floor(epoch_ms(bus_time) / 10000) AS BIGINT) AS batch_id,
  json_extract_string(v_rsvp_id, '$') AS id,
  CASE WHEN coalesce(mt_txt, '') = '' THEN ''
       ELSE replace(strftime(make_timestamp(CAST(mt_txt AS BIGINT) * 1000), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') END AS mtime,
  coalesce(json_extract_string(v_response, '$'), '') AS response,
  coalesce(CAST(g_txt AS INTEGER), 0) AS guests,
  coalesce(json_extract_string(v_visibility, '$'), '') AS visibility,
  CASE WHEN ven IS NOT NULL THEN coalesce(json_extract_string(list_filter(ven, lambda x: x[1] = 'venue_id')[-1][2], '$'), '') END AS venue_id,
  CASE WHEN ven IS NOT NULL THEN coalesce(json_extract_string(list_filter(ven, lambda x: x[1] = 'venue_name')[-1][2], '$'), '') END AS venue_name,
  CASE WHEN ven IS NOT NULL THEN coalesce(try_cast(json_extract_string(list_filter(ven, lambda x: x[1] = 'lon')[-1][2], '$') AS DOUBLE), 'NaN'::DOUBLE) ELSE 0.0 END AS venue_lon,
  CASE WHEN ven IS NOT NULL THEN coalesce(try_cast(json_extract_string(list_filter(ven, lambda x: x[1] = 'lat')[-1][2], '$') AS DOUBLE), 'NaN'::DOUBLE) ELSE 0.0 END AS venue_lat,
  CASE WHEN ev IS NOT NULL THEN coalesce(json_extract_string(list_filter(ev, lambda x: x[1] = 'event_id')[-1][2], '$'), '') END AS event_id,
  CASE WHEN ev IS NOT NULL THEN coalesce(json_extract_string(list_filter(ev, lambda x: x[1] = 'event_name')[-1][2], '$'), '') END AS event_name,
  CASE WHEN ev IS NOT NULL THEN
    CASE WHEN coalesce(et_txt, '') = '' THEN ''
         ELSE replace(strftime(make_timestamp(CAST(et_txt AS BIGINT) * 1000), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') END END AS event_time,
  CASE WHEN ev IS NOT NULL THEN coalesce(json_extract_string(list_filter(ev, lambda x: x[1] = 'event_url')[-1][2], '$'), '') END AS event_url,
  CASE WHEN mem IS NOT NULL THEN coalesce(json_extract_string(list_filter(mem, lambda x: x[1] = 'member_id')[-1][2], '$'), '') END AS mem_id,
  CASE WHEN mem IS NOT NULL THEN coalesce(json_extract_string(list_filter(mem, lambda x: x[1] = 'member_name')[-1][2], '$'), '') END AS mem_name,
  CASE WHEN grp IS NOT NULL THEN coalesce(json_extract_string(list_filter(grp, lambda x: x[1] = 'group_id')[-1][2], '$'), '') END AS group_id,
  CASE WHEN grp IS NOT NULL THEN coalesce(json_extract_string(list_filter(grp, lambda x: x[1] = 'group_name')[-1][2], '$'), '') END AS group_name,
  CASE WHEN grp IS NOT NULL THEN
    CASE WHEN json_type(v_topics) = 'ARRAY'
         THEN array_to_string([json_extract_string(list_filter(list_zip(json_keys(t), json_extract(t, '$.*')),
                                                               lambda x: x[1] = 'topic_name')[-1][2], '$')
                               FOR t IN json_extract(v_topics, '$[*]')], ',')
         ELSE '' END END AS group_topics,
  CASE WHEN grp IS NOT NULL THEN coalesce(try_cast(json_extract_string(list_filter(grp, lambda x: x[1] = 'group_lon')[-1][2], '$') AS DOUBLE), 'NaN'::DOUBLE) ELSE 0.0 END AS group_lon,
  CASE WHEN grp IS NOT NULL THEN coalesce(try_cast(json_extract_string(list_filter(grp, lambda x: x[1] = 'group_lat')[-1][2], '$') AS DOUBLE), 'NaN'::DOUBLE) ELSE 0.0 END AS group_lat,
  CASE WHEN grp IS NOT NULL THEN coalesce(json_extract_string(list_filter(grp, lambda x: x[1] = 'group_city')[-1][2], '$'), '') END AS group_city,
  CASE WHEN grp IS NOT NULL THEN coalesce(json_extract_string(list_filter(grp, lambda x: x[1] = 'group_state')[-1][2], '$'), '') END AS group_state,
  CASE WHEN grp IS NOT NULL THEN coalesce(json_extract_string(list_filter(grp, lambda x: x[1] = 'group_country')[-1][2], '$'), '') END AS group_country
FROM rsvp_validation WHERE reason IS NULL
