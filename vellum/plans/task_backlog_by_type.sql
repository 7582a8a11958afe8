SELECT task_type, count(*) AS tasks, count(*) FILTER (WHERE trycount > 0) AS retried,
       count(*) FILTER (WHERE trycount IS NULL) AS unknown_trycount,
       max(trycount) AS max_trycount, min(created) AS oldest_created
FROM task_queue GROUP BY task_type
