SELECT l.id AS list_id, l.creator_id, l.created_at, u.registration_dt, u.last_login_dt
FROM app_list l JOIN app_user u ON l.creator_id = u.id
