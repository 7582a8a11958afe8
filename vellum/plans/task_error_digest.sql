SELECT task_type,
       regexp_replace(regexp_extract(last_error, '^([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') AS error_head,
       count(*) AS tasks, max(trycount) AS max_trycount, max(created) AS newest_created
FROM task_queue
WHERE trycount > 0 AND last_error IS NOT NULL
GROUP BY 1, 2
