WITH w AS (SELECT DISTINCT creator_id, CAST(date_trunc('week', created_at) AS DATE) AS week_start
           FROM app_todo WHERE created_at < TIMESTAMP '2026-12-01 00:00:00' AND creator_id IS NOT NULL),
c AS (SELECT week_start, count(*) AS n FROM w GROUP BY week_start),
weeks AS (SELECT CAST(d AS DATE) AS week_start
          FROM range((SELECT min(week_start) FROM c),
                     CAST(date_trunc('week', DATE '2026-12-01') AS DATE) - INTERVAL 6 DAY,
                     INTERVAL 7 DAY) r(d))
SELECT weeks.week_start, coalesce(c.n, 0) AS active_users
FROM weeks LEFT JOIN c ON c.week_start = weeks.week_start
