WITH per AS (
  SELECT creator_id, count(*) AS n, count(DISTINCT list_id) AS l,
         count(CASE WHEN is_finished THEN 1 END) AS f
  FROM app_todo GROUP BY creator_id)
SELECT u.id AS user_id, u.registration_dt, CAST(u.last_login_dt AS DATE) AS last_login_date,
       CAST(coalesce(n, 0) AS INTEGER) AS total_todo, CAST(coalesce(l, 0) AS INTEGER) AS total_list,
       CAST(coalesce(f, 0) AS INTEGER) AS total_finished_todo
FROM app_user u LEFT JOIN per ON per.creator_id = u.id
