WITH RECURSIVE held(principal, role) AS (
    SELECT DISTINCT member_name, member_name FROM role_edges
    UNION
    SELECT h.principal, e.role_name FROM held h JOIN role_edges e ON e.member_name = h.role
),
ups AS (
    SELECT f.file_id, f.task_id, f.delivered_by AS uploader, s.maintainer_role AS chosen_role
    FROM landed_files f LEFT JOIN feed_sources s ON s.import_name = f.import_name
    WHERE f.delivered_by IS NOT NULL
)
SELECT u.file_id, u.task_id, u.uploader, u.chosen_role,
       coalesce(h.role IS NOT NULL, false) AS accepted,
       CASE WHEN h.role IS NOT NULL THEN u.uploader ELSE t.maintainer_user END AS owner_user,
       CASE WHEN h.role IS NOT NULL THEN u.chosen_role ELSE t.maintainer_role END AS owner_role
FROM ups u
LEFT JOIN held h ON h.principal = u.uploader AND h.role = u.chosen_role
LEFT JOIN task_log t ON t.task_id = u.task_id
