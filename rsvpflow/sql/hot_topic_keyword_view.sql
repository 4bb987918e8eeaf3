-- Stored hot-topic cells with the serving column names.
SELECT row_key AS rowkey, event_date, hot_topic AS hot_topic_keyword,
       CASE WHEN regexp_full_match(occ_num, '[+-]?[0-9]+') THEN try_cast(occ_num AS INTEGER) END AS occurance
FROM hot_topic_cells
