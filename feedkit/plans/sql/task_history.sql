SELECT CAST(row_number() OVER (ORDER BY task_id DESC) AS INTEGER) AS rank,
       task_id, status, strftime(start_time, '%Y-%m-%d %H:%M') AS started, maintainer_role
FROM task_log
WHERE import_name = 'meter_readings' AND maintainer_user = 'staff_03'
