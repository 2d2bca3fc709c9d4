SELECT DATE '2026-12-01' AS as_of,
       (SELECT dau FROM (SELECT count(DISTINCT creator_id) AS dau FROM app_todo
WHERE CAST(created_at AS DATE) = DATE '2026-12-01' - INTERVAL 1 DAY)) AS dau,
       (SELECT mau FROM (SELECT count(DISTINCT creator_id) AS mau FROM app_todo
WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-12-01' - INTERVAL 30 DAY AND DATE '2026-12-01' - INTERVAL 1 DAY)) AS mau,
       (SELECT new_registrations FROM (SELECT count(*) AS new_registrations FROM app_user
WHERE CAST(registration_dt AS DATE) BETWEEN DATE '2026-12-01' - INTERVAL 7 DAY AND DATE '2026-12-01' - INTERVAL 1 DAY)) AS new_registrations,
       (SELECT churned_users FROM (WITH last AS (SELECT creator_id, max(CAST(created_at AS DATE)) AS d FROM app_todo
              WHERE CAST(created_at AS DATE) < DATE '2026-12-01' AND creator_id IS NOT NULL GROUP BY creator_id)
SELECT count(*) FILTER (WHERE d < DATE '2026-12-01' - INTERVAL 30 DAY) AS churned_users FROM last)) AS churned_users,
       (SELECT returned_users FROM (WITH d AS (SELECT DISTINCT creator_id, CAST(created_at AS DATE) AS day FROM app_todo
           WHERE CAST(created_at AS DATE) < DATE '2026-12-01' AND creator_id IS NOT NULL),
p AS (SELECT creator_id, day, lag(day) OVER (PARTITION BY creator_id ORDER BY day) AS prev FROM d)
SELECT count(DISTINCT creator_id) AS returned_users FROM p
WHERE day >= DATE '2026-12-01' - INTERVAL 30 DAY AND prev IS NOT NULL AND day - prev > 30)) AS returned_users,
       (SELECT avg_lists_per_user FROM (WITH l AS (SELECT count(*) AS lists FROM app_list WHERE CAST(created_at AS DATE) < DATE '2026-12-01'),
u AS (SELECT count(*) AS users FROM app_user WHERE CAST(registration_dt AS DATE) < DATE '2026-12-01')
SELECT lists, users, CASE WHEN users = 0 THEN NULL ELSE lists / users END AS avg_lists_per_user FROM l, u)) AS avg_lists_per_user,
       (SELECT avg_todos_per_user FROM (WITH t AS (SELECT count(*) AS todos FROM app_todo WHERE CAST(created_at AS DATE) < DATE '2026-12-01'),
u AS (SELECT count(*) AS users FROM app_user WHERE CAST(registration_dt AS DATE) < DATE '2026-12-01')
SELECT todos, users, CASE WHEN users = 0 THEN NULL ELSE todos / users END AS avg_todos_per_user FROM t, u)) AS avg_todos_per_user,
       (SELECT stickiness FROM (WITH a AS (SELECT count(DISTINCT creator_id) FILTER (WHERE CAST(created_at AS DATE) = DATE '2026-12-01' - INTERVAL 1 DAY) AS dau,
                  count(DISTINCT creator_id) AS mau
           FROM app_todo WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-12-01' - INTERVAL 30 DAY AND DATE '2026-12-01' - INTERVAL 1 DAY)
SELECT dau, mau, CASE WHEN mau = 0 THEN NULL ELSE dau / mau END AS stickiness FROM a)) AS stickiness,
       (SELECT cohort_users FROM (WITH c AS (SELECT id, CAST(registration_dt AS DATE) AS r FROM app_user
           WHERE CAST(registration_dt AS DATE) BETWEEN DATE '2026-12-01' - INTERVAL 37 DAY AND DATE '2026-12-01' - INTERVAL 7 DAY),
a AS (SELECT c.id, count(DISTINCT CAST(t.created_at AS DATE)) AS days
      FROM c JOIN app_todo t ON t.creator_id = c.id
      WHERE CAST(t.created_at AS DATE) - c.r BETWEEN 0 AND 6 GROUP BY c.id)
SELECT (SELECT count(*) FROM c) AS cohort_users,
       (SELECT count(*) FROM a WHERE days >= 4) AS engaged_users)) AS cohort_users,
       (SELECT engaged_users FROM (WITH c AS (SELECT id, CAST(registration_dt AS DATE) AS r FROM app_user
           WHERE CAST(registration_dt AS DATE) BETWEEN DATE '2026-12-01' - INTERVAL 37 DAY AND DATE '2026-12-01' - INTERVAL 7 DAY),
a AS (SELECT c.id, count(DISTINCT CAST(t.created_at AS DATE)) AS days
      FROM c JOIN app_todo t ON t.creator_id = c.id
      WHERE CAST(t.created_at AS DATE) - c.r BETWEEN 0 AND 6 GROUP BY c.id)
SELECT (SELECT count(*) FROM c) AS cohort_users,
       (SELECT count(*) FROM a WHERE days >= 4) AS engaged_users)) AS engaged_users
