WITH RECURSIVE held(principal, role) AS (
    SELECT DISTINCT member_name, member_name FROM role_edges
    UNION
    SELECT h.principal, e.role_name FROM held h JOIN role_edges e ON e.member_name = h.role
)
SELECT DISTINCT h.principal, r.target_table
FROM held h
JOIN feed_sources s ON s.maintainer_role = h.role
JOIN feed_routes r ON r.import_name = s.import_name
