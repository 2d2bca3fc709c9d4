WITH typed AS (
  SELECT created_at::DATE AS day,
         translate(regexp_replace(description, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
  FROM app_todo)
SELECT day,
       CASE name WHEN 'planning' THEN 'Planning' WHEN 'start' THEN 'Start' WHEN 'check status' THEN 'Check Status'
                 WHEN 'postpone' THEN 'Postpone' WHEN 'call' THEN 'Call' ELSE 'Other' END AS task_name,
       count(*) AS todo_count
FROM typed GROUP BY ALL
