SELECT id, task_type, trycount, created, uid, last_error
FROM task_queue
WHERE coalesce(trycount, 0) <= 0
