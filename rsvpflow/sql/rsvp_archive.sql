-- Archive lines split into the 23 text fields; 'null' and '\N' read as NULL.
SELECT batch_dir,
  nullif(nullif(p[1], 'null'), '\N') AS id, nullif(nullif(p[2], 'null'), '\N') AS mtime,
  nullif(nullif(p[3], 'null'), '\N') AS response, nullif(nullif(p[4], 'null'), '\N') AS guests,
  nullif(nullif(p[5], 'null'), '\N') AS visibility, nullif(nullif(p[6], 'null'), '\N') AS venue_id,
  nullif(nullif(p[7], 'null'), '\N') AS venue_name, nullif(nullif(p[8], 'null'), '\N') AS venue_lon,
  nullif(nullif(p[9], 'null'), '\N') AS venue_lat, nullif(nullif(p[10], 'null'), '\N') AS event_id,
  nullif(nullif(p[11], 'null'), '\N') AS event_name, nullif(nullif(p[12], 'null'), '\N') AS event_time,
  nullif(nullif(p[13], 'null'), '\N') AS event_url, nullif(nullif(p[14], 'null'), '\N') AS mem_id,
  nullif(nullif(p[15], 'null'), '\N') AS mem_name, nullif(nullif(p[16], 'null'), '\N') AS group_id,
  nullif(nullif(p[17], 'null'), '\N') AS group_name, nullif(nullif(p[18], 'null'), '\N') AS group_topics,
  nullif(nullif(p[19], 'null'), '\N') AS group_lon, nullif(nullif(p[20], 'null'), '\N') AS group_lat,
  nullif(nullif(p[21], 'null'), '\N') AS group_city, nullif(nullif(p[22], 'null'), '\N') AS group_state,
  nullif(nullif(p[23], 'null'), '\N') AS group_country
FROM (SELECT batch_dir, string_split(line, chr(9)) AS p FROM archive_lines)
