WITH used AS (
  SELECT id, greatest(registration_dt, last_login_dt,
                      (SELECT max(created_at) FROM app_todo WHERE creator_id = u.id)) AS last_used
  FROM app_user u),
gone AS (SELECT * FROM used WHERE last_used < TIMESTAMP '2025-12-01'),
kept_lists AS (
  SELECT DISTINCT list_id FROM app_todo
  WHERE creator_id IN (SELECT id FROM used WHERE id NOT IN (SELECT id FROM gone)))
SELECT id AS user_id, last_used,
       (SELECT count(*) FROM app_todo WHERE creator_id = g.id) AS todos_deleted,
       (SELECT count(*) FROM app_list l WHERE creator_id = g.id
        AND NOT EXISTS (SELECT 1 FROM kept_lists k WHERE k.list_id = l.id)) AS lists_deleted,
       (SELECT count(*) FROM app_list l WHERE creator_id = g.id
        AND EXISTS (SELECT 1 FROM kept_lists k WHERE k.list_id = l.id)) AS lists_passed_on
FROM gone g
