WITH RECURSIVE held(principal, role) AS (
    SELECT DISTINCT member_name, member_name FROM role_edges
    UNION
    SELECT h.principal, e.role_name FROM held h JOIN role_edges e ON e.member_name = h.role
)
SELECT principal, role FROM held
