SELECT DISTINCT 'list_creator' AS relation, l.id AS child_id, l.creator_id AS missing_id FROM app_list l
WHERE l.creator_id IS NOT NULL AND l.creator_id NOT IN (SELECT id FROM app_user WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'todo_creator', t.id, t.creator_id FROM app_todo t
WHERE t.creator_id IS NOT NULL AND t.creator_id NOT IN (SELECT id FROM app_user WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'todo_list', t.id, t.list_id FROM app_todo t
WHERE t.list_id IS NOT NULL AND t.list_id NOT IN (SELECT id FROM app_list WHERE id IS NOT NULL)
