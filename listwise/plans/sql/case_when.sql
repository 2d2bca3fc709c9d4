SELECT id AS todo_id, CAST(CASE WHEN is_finished THEN 1 ELSE 0 END AS INTEGER) AS finished_flag FROM app_todo
