WITH a AS (SELECT count(DISTINCT creator_id) FILTER (WHERE CAST(created_at AS DATE) = DATE '2026-12-01' - INTERVAL 1 DAY) AS dau,
                  count(DISTINCT creator_id) AS mau
           FROM app_todo WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-12-01' - INTERVAL 30 DAY AND DATE '2026-12-01' - INTERVAL 1 DAY)
SELECT dau, mau, CASE WHEN mau = 0 THEN NULL ELSE dau / mau END AS stickiness FROM a
