WITH last AS (SELECT creator_id, max(CAST(created_at AS DATE)) AS d FROM app_todo
              WHERE CAST(created_at AS DATE) < DATE '2026-12-01' AND creator_id IS NOT NULL GROUP BY creator_id)
SELECT count(*) FILTER (WHERE d < DATE '2026-12-01' - INTERVAL 30 DAY) AS churned_users FROM last
