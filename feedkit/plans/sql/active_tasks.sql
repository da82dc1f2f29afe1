SELECT task_id, status,
       (status IS NULL OR (status <> 'completed' AND NOT starts_with(status, 'error'))) AS active
FROM task_log
