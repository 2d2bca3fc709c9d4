WITH l AS (SELECT count(*) AS lists FROM app_list WHERE CAST(created_at AS DATE) < DATE '2026-12-01'),
u AS (SELECT count(*) AS users FROM app_user WHERE CAST(registration_dt AS DATE) < DATE '2026-12-01')
SELECT lists, users, CASE WHEN users = 0 THEN NULL ELSE lists / users END AS avg_lists_per_user FROM l, u
