WITH per AS (SELECT list_id, count(*) AS n, count(*) FILTER (WHERE is_finished) AS f
             FROM app_todo WHERE CAST(created_at AS DATE) < DATE '2026-12-01' GROUP BY list_id)
SELECT l.id AS list_id, coalesce(n, 0) AS todo_count, coalesce(f, 0) AS finished_count,
       CASE WHEN coalesce(n, 0) = 0 THEN NULL ELSE 100.0 * f / n END AS completion_pct
FROM app_list l LEFT JOIN per ON per.list_id = l.id WHERE CAST(l.created_at AS DATE) < DATE '2026-12-01'
