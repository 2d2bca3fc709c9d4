SELECT t.id AS todo_id, t.created_at, t.finished_at, t.creator_id, t.list_id,
       l.created_at AS list_created_at, u.registration_dt, u.last_login_dt
FROM app_todo t JOIN app_list l ON t.list_id = l.id JOIN app_user u ON t.creator_id = u.id
