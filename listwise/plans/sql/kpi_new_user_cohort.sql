WITH c AS (SELECT id, CAST(registration_dt AS DATE) AS r FROM app_user
           WHERE CAST(registration_dt AS DATE) BETWEEN DATE '2026-12-01' - INTERVAL 37 DAY AND DATE '2026-12-01' - INTERVAL 7 DAY),
a AS (SELECT c.id, count(DISTINCT CAST(t.created_at AS DATE)) AS days
      FROM c JOIN app_todo t ON t.creator_id = c.id
      WHERE CAST(t.created_at AS DATE) - c.r BETWEEN 0 AND 6 GROUP BY c.id)
SELECT (SELECT count(*) FROM c) AS cohort_users,
       (SELECT count(*) FROM a WHERE days >= 4) AS engaged_users
