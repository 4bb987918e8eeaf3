-- Keyword occurrences per event day over the archive.
SELECT event_date, keyword, count(*) AS occ_num FROM rsvp_archive_keywords GROUP BY ALL
