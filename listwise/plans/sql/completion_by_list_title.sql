WITH per AS (SELECT list_id, count(*) AS n, count(*) FILTER (WHERE is_finished) AS f FROM app_todo GROUP BY list_id),
g AS (SELECT l.title, count(*) AS lists, coalesce(sum(n), 0) AS todos, coalesce(sum(f), 0) AS finished_todos
      FROM app_list l LEFT JOIN per ON per.list_id = l.id GROUP BY l.title)
SELECT title, lists, CAST(todos AS BIGINT) AS todos, CAST(finished_todos AS BIGINT) AS finished_todos,
       CASE WHEN todos = 0 THEN NULL ELSE 100.0 * finished_todos / todos END AS completion_pct FROM g
