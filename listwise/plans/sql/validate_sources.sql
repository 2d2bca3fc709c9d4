WITH nn AS (SELECT 'app_user' AS table_name, c AS column_name, n AS null_count FROM (
  SELECT unnest(['id','user_name','email','password_hash','registration_dt','last_login_dt','is_admin']) AS c,
         unnest([count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE user_name IS NULL),
                 count(*) FILTER (WHERE email IS NULL), count(*) FILTER (WHERE password_hash IS NULL),
                 count(*) FILTER (WHERE registration_dt IS NULL), count(*) FILTER (WHERE last_login_dt IS NULL),
                 count(*) FILTER (WHERE is_admin IS NULL)]) AS n FROM app_user)
UNION ALL
SELECT 'app_list', c, n FROM (
  SELECT unnest(['id','title','created_at','creator_id']) AS c,
         unnest([count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE title IS NULL),
                 count(*) FILTER (WHERE created_at IS NULL), count(*) FILTER (WHERE creator_id IS NULL)]) AS n
  FROM app_list)
UNION ALL
SELECT 'app_todo', c, n FROM (
  SELECT unnest(['id','description','created_at','is_finished','creator_id','list_id']) AS c,
         unnest([count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE description IS NULL),
                 count(*) FILTER (WHERE created_at IS NULL), count(*) FILTER (WHERE is_finished IS NULL),
                 count(*) FILTER (WHERE creator_id IS NULL), count(*) FILTER (WHERE list_id IS NULL)]) AS n
  FROM app_todo)),
pk AS (SELECT 'app_user' AS table_name, id, count(*) AS occurrences FROM app_user WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'app_list', id, count(*) FROM app_list WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'app_todo', id, count(*) FROM app_todo WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
uq AS (SELECT 'user_name' AS column_name, user_name AS shared_value, count(*) AS occurrences FROM app_user
WHERE user_name IS NOT NULL GROUP BY user_name HAVING count(*) > 1
UNION ALL
SELECT 'email', email, count(*) FROM app_user WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1),
fk AS (SELECT DISTINCT 'list_creator' AS relation, l.id AS child_id, l.creator_id AS missing_id FROM app_list l
WHERE l.creator_id IS NOT NULL AND l.creator_id NOT IN (SELECT id FROM app_user WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'todo_creator', t.id, t.creator_id FROM app_todo t
WHERE t.creator_id IS NOT NULL AND t.creator_id NOT IN (SELECT id FROM app_user WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'todo_list', t.id, t.list_id FROM app_todo t
WHERE t.list_id IS NOT NULL AND t.list_id NOT IN (SELECT id FROM app_list WHERE id IS NOT NULL)),
ml AS (SELECT DISTINCT * FROM (
  SELECT 'app_user' AS table_name, 'user_name' AS column_name, id, CAST(length(user_name) AS INTEGER) AS value_length FROM app_user WHERE length(user_name) > 64
  UNION ALL SELECT 'app_user', 'email', id, length(email) FROM app_user WHERE length(email) > 64
  UNION ALL SELECT 'app_user', 'password_hash', id, length(password_hash) FROM app_user WHERE length(password_hash) > 128
  UNION ALL SELECT 'app_list', 'title', id, length(title) FROM app_list WHERE length(title) > 64
  UNION ALL SELECT 'app_todo', 'description', id, length(description) FROM app_todo WHERE length(description) > 255)),
tor AS (SELECT DISTINCT rule, id FROM (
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
            WHERE t.created_at > u.last_login_dt OR t.finished_at > u.last_login_dt))
SELECT 'not_null' AS check_name, table_name || '.' || column_name AS rule, null_count AS violations
FROM nn WHERE null_count > 0
UNION ALL SELECT 'primary_key', table_name, count(*) FROM pk GROUP BY table_name
UNION ALL SELECT 'unique', column_name, count(*) FROM uq GROUP BY column_name
UNION ALL SELECT 'foreign_key', relation, count(*) FROM fk GROUP BY relation
UNION ALL SELECT 'max_length', table_name || '.' || column_name, count(*) FROM ml GROUP BY table_name, column_name
UNION ALL SELECT 'temporal_order', rule, count(*) FROM tor GROUP BY rule
