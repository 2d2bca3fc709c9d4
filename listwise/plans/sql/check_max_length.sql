SELECT DISTINCT * FROM (
  SELECT 'app_user' AS table_name, 'user_name' AS column_name, id, CAST(length(user_name) AS INTEGER) AS value_length FROM app_user WHERE length(user_name) > 64
  UNION ALL SELECT 'app_user', 'email', id, length(email) FROM app_user WHERE length(email) > 64
  UNION ALL SELECT 'app_user', 'password_hash', id, length(password_hash) FROM app_user WHERE length(password_hash) > 128
  UNION ALL SELECT 'app_list', 'title', id, length(title) FROM app_list WHERE length(title) > 64
  UNION ALL SELECT 'app_todo', 'description', id, length(description) FROM app_todo WHERE length(description) > 255)
