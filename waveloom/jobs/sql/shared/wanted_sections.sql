-- The sections and levels that each request wants.
WITH sections AS (
    SELECT request_name, left(var_code, 1) AS section FROM variable_requests WHERE scheme = 'core'
    UNION
    SELECT request_name, left(var_code, 2) FROM variable_requests WHERE scheme = 'core' AND contains(var_code, 'lb')
)
SELECT *, 'r' AS level FROM sections
UNION ALL
SELECT *, 'h' FROM sections WHERE section IN ('h', 'q', 'r', 'u')
