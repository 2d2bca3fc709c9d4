SELECT * FROM (VALUES
  ('agg_daily_user_todo', 1, 'user_id', 'bigint'),
  ('agg_daily_user_todo', 2, 'registration_dt', 'timestamp_ntz'),
  ('agg_daily_user_todo', 3, 'date', 'date'),
  ('agg_daily_user_todo', 4, 'todo_count', 'int'),
  ('agg_daily_user_todo', 5, 'list_count', 'int'),
  ('agg_daily_user_todo', 6, 'finished_count', 'int'),
  ('dim_user', 1, 'user_id', 'bigint'),
  ('dim_user', 2, 'registration_dt', 'timestamp_ntz'),
  ('dim_user', 3, 'last_login_date', 'date'),
  ('dim_user', 4, 'total_todo', 'int'),
  ('dim_user', 5, 'total_list', 'int'),
  ('dim_user', 6, 'total_finished_todo', 'int'))
AS t(table_name, position, column_name, data_type)
