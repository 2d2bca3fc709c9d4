WITH d AS (SELECT creator_id, CAST(created_at AS DATE) AS date, count(*) AS n,
                  count(DISTINCT list_id) AS l FROM app_todo GROUP BY 1, 2)
SELECT creator_id, CAST(sum(n) AS INTEGER) AS total_todo, CAST(sum(l) AS INTEGER) AS total_list
FROM d GROUP BY creator_id
