SELECT creator_id, count(*) AS todo_count FROM app_todo GROUP BY creator_id
