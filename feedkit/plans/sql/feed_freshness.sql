SELECT s.import_name, l.last_landed_at, c.last_completed_start,
       (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(l.last_landed_at)) / 3600000000.0 AS age_hours
FROM (SELECT DISTINCT import_name FROM feed_sources) s
LEFT JOIN (SELECT import_name, max(landed_at) AS last_landed_at FROM landed_files GROUP BY 1) l ON l.import_name = s.import_name
LEFT JOIN (SELECT import_name, max(start_time) AS last_completed_start FROM task_log WHERE status = 'completed' GROUP BY 1) c
  ON c.import_name = s.import_name
