SELECT id AS todo_id, CAST(created_at AS DATE) AS created_date,
       date_diff('microsecond', created_at, finished_at) / 3600000000.0 AS hours_to_finish
FROM app_todo
