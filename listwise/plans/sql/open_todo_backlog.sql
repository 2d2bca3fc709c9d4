SELECT creator_id AS user_id, count(*) AS open_todos,
       CAST(min(created_at) AS DATE) AS oldest_open_date,
       CAST(DATE '2026-12-01' - CAST(min(created_at) AS DATE) AS INTEGER) AS oldest_open_age_days
FROM app_todo
WHERE created_at < TIMESTAMP '2026-12-01 00:00:00' AND creator_id IS NOT NULL
  AND NOT coalesce(is_finished, false)
GROUP BY creator_id
