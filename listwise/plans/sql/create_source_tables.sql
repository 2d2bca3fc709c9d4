SELECT * FROM (VALUES
  ('app_user', 1, 'id', 'bigint', true, NULL, NULL),
  ('app_user', 2, 'user_name', 'string', true, 64, NULL),
  ('app_user', 3, 'email', 'string', true, 64, NULL),
  ('app_user', 4, 'password_hash', 'string', true, 128, NULL),
  ('app_user', 5, 'registration_dt', 'timestamp_ntz', true, NULL, NULL),
  ('app_user', 6, 'last_login_dt', 'timestamp_ntz', true, NULL, NULL),
  ('app_user', 7, 'is_admin', 'boolean', true, NULL, NULL),
  ('app_list', 1, 'id', 'bigint', true, NULL, NULL),
  ('app_list', 2, 'title', 'string', true, 64, NULL),
  ('app_list', 3, 'created_at', 'timestamp_ntz', true, NULL, NULL),
  ('app_list', 4, 'creator_id', 'bigint', true, NULL, 'app_user.id'),
  ('app_todo', 1, 'id', 'bigint', true, NULL, NULL),
  ('app_todo', 2, 'description', 'string', true, 255, NULL),
  ('app_todo', 3, 'created_at', 'timestamp_ntz', true, NULL, NULL),
  ('app_todo', 4, 'finished_at', 'timestamp_ntz', false, NULL, NULL),
  ('app_todo', 5, 'is_finished', 'boolean', true, NULL, NULL),
  ('app_todo', 6, 'creator_id', 'bigint', true, NULL, 'app_user.id'),
  ('app_todo', 7, 'list_id', 'bigint', true, NULL, 'app_list.id'))
AS t(table_name, position, column_name, data_type, required, max_length, refers_to)
