SELECT count(DISTINCT creator_id) AS dau FROM app_todo
WHERE CAST(created_at AS DATE) = DATE '2026-12-01' - INTERVAL 1 DAY
