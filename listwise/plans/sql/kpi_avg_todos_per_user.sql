WITH t AS (SELECT count(*) AS todos FROM app_todo WHERE CAST(created_at AS DATE) < DATE '2026-12-01'),
u AS (SELECT count(*) AS users FROM app_user WHERE CAST(registration_dt AS DATE) < DATE '2026-12-01')
SELECT todos, users, CASE WHEN users = 0 THEN NULL ELSE todos / users END AS avg_todos_per_user FROM t, u
