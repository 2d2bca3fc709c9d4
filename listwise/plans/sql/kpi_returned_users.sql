WITH d AS (SELECT DISTINCT creator_id, CAST(created_at AS DATE) AS day FROM app_todo
           WHERE CAST(created_at AS DATE) < DATE '2026-12-01' AND creator_id IS NOT NULL),
p AS (SELECT creator_id, day, lag(day) OVER (PARTITION BY creator_id ORDER BY day) AS prev FROM d)
SELECT count(DISTINCT creator_id) AS returned_users FROM p
WHERE day >= DATE '2026-12-01' - INTERVAL 30 DAY AND prev IS NOT NULL AND day - prev > 30
