-- Archive lines stored more than once.
SELECT line, count(*) AS copies, count(DISTINCT batch_dir) AS folders FROM archive_lines GROUP BY line HAVING count(*) > 1
