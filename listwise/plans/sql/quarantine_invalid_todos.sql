WITH rep AS (SELECT id FROM app_todo WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
j AS (SELECT t.*, l.id AS lid, l.created_at AS lcreated, u.id AS uid, u.last_login_dt AS login, r.id AS rid
      FROM app_todo t LEFT JOIN app_list l ON t.list_id = l.id
      LEFT JOIN app_user u ON t.creator_id = u.id LEFT JOIN rep r ON t.id = r.id),
x AS (SELECT id, description, created_at, finished_at, is_finished, creator_id, list_id,
             list_sort(list_filter([
               CASE WHEN id IS NULL OR description IS NULL OR created_at IS NULL OR is_finished IS NULL
                         OR creator_id IS NULL OR list_id IS NULL THEN 'null_required' END,
               CASE WHEN rid IS NOT NULL THEN 'repeated_id' END,
               CASE WHEN creator_id IS NOT NULL AND uid IS NULL THEN 'unknown_creator' END,
               CASE WHEN list_id IS NOT NULL AND lid IS NULL THEN 'unknown_list' END,
               CASE WHEN length(description) > 255 THEN 'description_too_long' END,
               CASE WHEN created_at < lcreated THEN 'todo_before_list' END,
               CASE WHEN finished_at < created_at THEN 'todo_finished_before_created' END,
               CASE WHEN created_at > login OR finished_at > login THEN 'todo_after_creator_login' END],
               lambda r: r IS NOT NULL)) AS reasons
      FROM j)
SELECT * FROM x WHERE len(reasons) > 0
