SELECT 'app_user' AS table_name, id, count(*) AS occurrences FROM app_user WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'app_list', id, count(*) FROM app_list WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'app_todo', id, count(*) FROM app_todo WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
