WITH RECURSIVE held(role) AS (
    SELECT 'staff_03'
    UNION
    SELECT e.role_name FROM held h JOIN role_edges e ON e.member_name = h.role
)
SELECT t.task_id, t.import_name, t.maintainer_role
FROM task_log t
WHERE t.maintainer_role IN (SELECT role FROM held WHERE role IN ('team_energy', 'team_market', 'lead_energy'))
