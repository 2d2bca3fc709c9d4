SELECT t.id AS todo_id, t.creator_id, t.list_id, t.created_at, t.is_finished,
       u.id AS user_id, u.registration_dt
FROM app_todo t LEFT JOIN app_user u ON t.creator_id = u.id
