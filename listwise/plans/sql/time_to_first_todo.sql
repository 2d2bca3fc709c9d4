WITH f AS (SELECT creator_id, min(CAST(created_at AS DATE)) AS d FROM app_todo GROUP BY creator_id)
SELECT u.id AS user_id, f.d AS first_todo_date,
       CAST(f.d - CAST(u.registration_dt AS DATE) AS INTEGER) AS days_to_first_todo
FROM app_user u LEFT JOIN f ON f.creator_id = u.id
