WITH c AS (SELECT creator_id, count(*) AS todo_count FROM app_todo
           WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-12-01' - INTERVAL 30 DAY AND DATE '2026-12-01' - INTERVAL 1 DAY
           GROUP BY creator_id)
SELECT CAST(row_number() OVER (ORDER BY todo_count DESC, creator_id) AS INTEGER) AS rank, creator_id, todo_count
FROM c ORDER BY todo_count DESC, creator_id LIMIT 10
