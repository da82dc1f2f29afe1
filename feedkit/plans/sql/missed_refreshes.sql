WITH runs AS (
    SELECT t.task_id, t.import_name, t.start_time,
           lag(t.start_time) OVER w AS prev_start,
           lag(t.task_id) OVER w AS prev_task,
           f.interval_months AS m, f.interval_seconds AS s
    FROM task_log t
    JOIN feed_sources f ON f.import_name = t.import_name
    WHERE f.automate AND f.interval_months IS NOT NULL AND f.interval_seconds IS NOT NULL
    WINDOW w AS (PARTITION BY t.import_name ORDER BY t.start_time, t.task_id)
)
SELECT import_name, task_id, prev_task AS previous_task_id,
       CAST(trunc((epoch_us(start_time) - epoch_us(prev_start)) / 1000000) AS BIGINT) AS gap_seconds
FROM runs
WHERE prev_start IS NOT NULL AND start_time > prev_start + to_months(2 * m) + to_seconds(2 * s)
