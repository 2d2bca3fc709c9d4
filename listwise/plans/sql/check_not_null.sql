SELECT 'app_user' AS table_name, c AS column_name, n AS null_count FROM (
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
  FROM app_todo)
