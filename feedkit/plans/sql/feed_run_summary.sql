SELECT import_name,
       count(*) AS n_tasks,
       count(*) FILTER (WHERE status IS NULL OR (status <> 'completed' AND NOT starts_with(status, 'error'))) AS n_active,
       count(*) FILTER (WHERE status = 'completed') AS n_completed,
       count(*) FILTER (WHERE starts_with(status, 'error')) AS n_error,
       max(start_time) AS last_start
FROM task_log
GROUP BY import_name
