SELECT count(DISTINCT creator_id) AS mau FROM app_todo
WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-12-01' - INTERVAL 30 DAY AND DATE '2026-12-01' - INTERVAL 1 DAY
