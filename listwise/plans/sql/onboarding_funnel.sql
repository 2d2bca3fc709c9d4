WITH steps AS (
  SELECT date_trunc('month', registration_dt)::DATE AS month,
         id IN (SELECT creator_id FROM app_list) AS made,
         id IN (SELECT creator_id FROM app_todo) AS wrote,
         id IN (SELECT creator_id FROM app_todo WHERE is_finished) AS finished
  FROM app_user)
SELECT month, count(*) AS registered, count(*) FILTER (made) AS made_list,
       count(*) FILTER (made AND wrote) AS wrote_todo,
       count(*) FILTER (made AND wrote AND finished) AS finished_todo
FROM steps GROUP BY month
