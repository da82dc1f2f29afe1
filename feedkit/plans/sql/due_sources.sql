SELECT import_name,
       CAST(last_update AS TIMESTAMP) + to_months(interval_months) + to_seconds(interval_seconds) AS due_at
FROM feed_sources
WHERE automate
  AND CAST(last_update AS TIMESTAMP) + to_months(interval_months) + to_seconds(interval_seconds) <= TIMESTAMP '2026-07-01 00:00:00'
