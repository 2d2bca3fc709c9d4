WITH todo AS (
  SELECT created_at::DATE AS made,
         CASE WHEN is_finished THEN
           CASE WHEN finished_at >= created_at THEN finished_at ELSE created_at END END::DATE AS closed
  FROM app_todo),
days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-11-30', INTERVAL 1 DAY))::DATE AS day)
SELECT day,
       (SELECT count(*) FROM todo WHERE made = day) AS created_todos,
       (SELECT count(*) FROM todo WHERE closed = day) AS closed_todos,
       (SELECT count(*) FROM todo WHERE made <= day AND (closed IS NULL OR closed > day)) AS open_todos
FROM days
