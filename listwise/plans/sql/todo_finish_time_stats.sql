WITH f AS (SELECT description, date_diff('microsecond', created_at, finished_at) / 3600000000.0 AS h
           FROM app_todo WHERE is_finished AND finished_at IS NOT NULL AND finished_at >= created_at)
SELECT description, count(*) AS finished_todos, avg(h) AS avg_hours, max(h) AS max_hours
FROM f GROUP BY description
