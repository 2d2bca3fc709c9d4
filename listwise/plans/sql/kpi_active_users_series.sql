WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-12-01' - INTERVAL 30 DAY, DATE '2026-12-01', INTERVAL 1 DAY) r(d)),
per AS (SELECT CAST(created_at AS DATE) AS day, count(DISTINCT creator_id) AS n FROM app_todo GROUP BY 1)
SELECT days.day, coalesce(per.n, 0) AS active_users FROM days LEFT JOIN per ON per.day = days.day
