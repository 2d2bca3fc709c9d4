WITH per AS (SELECT creator_id, count(DISTINCT CAST(created_at AS DATE)) AS n FROM app_todo
             WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-12-01' - INTERVAL 30 DAY AND DATE '2026-12-01' - INTERVAL 1 DAY
               AND creator_id IS NOT NULL GROUP BY creator_id)
SELECT CAST(n AS INTEGER) AS active_days, count(*) AS users FROM per GROUP BY n
