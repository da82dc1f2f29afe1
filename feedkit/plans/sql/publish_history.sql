WITH steps AS (
  SELECT target, task_id, step, coalesce(bool_or(completed), false) AS done
  FROM step_ledger WHERE step IN ('recreate_table', 'fill_table') GROUP BY ALL
), numbered AS (
  SELECT *, (SELECT count(*) FROM steps r WHERE r.target = s.target AND r.done AND r.step = 'recreate_table'
             AND (r.task_id < s.task_id OR (r.task_id = s.task_id AND (s.step = 'fill_table' OR r.step = s.step)))) AS made,
    (SELECT count(*) FROM steps r WHERE r.target = s.target AND r.done AND r.step = 'recreate_table') AS newest,
    (SELECT max(r.task_id) FROM steps r WHERE r.target = s.target AND r.done AND r.step = 'recreate_table' AND r.task_id <= s.task_id) AS base
  FROM steps s
)
SELECT target, task_id, step,
  CAST(row_number() OVER (PARTITION BY target ORDER BY task_id, step = 'fill_table') AS INTEGER) AS seq, done,
  CAST(CASE WHEN done THEN made END AS INTEGER) AS generation,
  CASE WHEN done THEN base END AS base_task_id,
  CASE WHEN NOT done THEN NULL WHEN made = newest THEN 'current' WHEN made = newest - 1 THEN 'backup' ELSE 'dropped' END AS state
FROM numbered
