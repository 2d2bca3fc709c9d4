SELECT DISTINCT rule, id FROM (
  SELECT 'user_login_before_registration' AS rule, id FROM app_user WHERE last_login_dt < registration_dt
  UNION ALL SELECT 'user_login_after_today', id FROM app_user WHERE last_login_dt > TIMESTAMP '2026-12-01 00:00:00'
  UNION ALL SELECT 'list_before_owner_registration', l.id FROM app_list l JOIN app_user u ON l.creator_id = u.id
            WHERE l.created_at < u.registration_dt
  UNION ALL SELECT 'list_after_owner_login', l.id FROM app_list l JOIN app_user u ON l.creator_id = u.id
            WHERE l.created_at > u.last_login_dt
  UNION ALL SELECT 'todo_before_list', t.id FROM app_todo t JOIN app_list l ON t.list_id = l.id
            WHERE t.created_at < l.created_at
  UNION ALL SELECT 'todo_finished_before_created', id FROM app_todo WHERE finished_at < created_at
  UNION ALL SELECT 'todo_after_creator_login', t.id FROM app_todo t JOIN app_user u ON t.creator_id = u.id
            WHERE t.created_at > u.last_login_dt OR t.finished_at > u.last_login_dt)
