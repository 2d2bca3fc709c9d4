SELECT id AS todo_id, CAST(created_at AS DATE) AS created_date FROM app_todo
