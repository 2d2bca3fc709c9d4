SELECT t.id AS todo_id, coalesce(u.id, t.creator_id) AS user_id,
       coalesce(t.created_at, u.registration_dt) AS activity_ts
FROM app_todo t LEFT JOIN app_user u ON t.creator_id = u.id
