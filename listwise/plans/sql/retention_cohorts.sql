WITH m AS (SELECT id, CAST(date_trunc('week', registration_dt) AS DATE) AS cohort_week
           FROM app_user WHERE CAST(registration_dt AS DATE) < DATE '2026-12-01'),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM m GROUP BY 1),
g AS (SELECT cohort_week, cohort_size, CAST(k AS INTEGER) AS week_offset
      FROM s, range(0, 1000) r(k) WHERE cohort_week + CAST(7 * k + 6 AS INTEGER) < DATE '2026-12-01'),
w AS (SELECT DISTINCT creator_id, CAST(date_trunc('week', created_at) AS DATE) AS wk FROM app_todo
      WHERE CAST(created_at AS DATE) < DATE '2026-12-01'),
a AS (SELECT m.cohort_week, CAST((w.wk - m.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS n
      FROM w JOIN m ON w.creator_id = m.id WHERE w.wk >= m.cohort_week GROUP BY 1, 2)
SELECT g.cohort_week, g.week_offset, g.cohort_size, coalesce(a.n, 0) AS active_users
FROM g LEFT JOIN a ON a.cohort_week = g.cohort_week AND a.week_offset = g.week_offset
