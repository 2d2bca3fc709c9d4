SELECT CAST(created_at AS DATE) AS day, description, count(*) AS todo_count FROM app_todo
WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-12-01' - INTERVAL 30 DAY AND DATE '2026-12-01' - INTERVAL 1 DAY
GROUP BY 1, 2
