SELECT f.file_id, f.task_id, f.import_name,
       CAST(trunc((epoch_us(f.landed_at) - epoch_us(t.start_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM landed_files f
JOIN task_log t ON t.task_id = f.task_id
WHERE (epoch_us(f.landed_at) - epoch_us(t.start_time)) / 1000000 >= 86401
