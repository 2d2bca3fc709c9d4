WITH dates AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2024-01-01', DATE '2026-12-02', INTERVAL 1 DAY) r(d)),
act AS (SELECT DISTINCT creator_id, CAST(created_at AS DATE) AS day FROM app_todo WHERE creator_id IS NOT NULL),
m AS (SELECT dates.as_of,
             count(DISTINCT act.creator_id) FILTER (WHERE act.day = dates.as_of - 1) AS dau,
             count(DISTINCT act.creator_id) AS mau
      FROM dates LEFT JOIN act ON act.day BETWEEN dates.as_of - 30 AND dates.as_of - 1
      GROUP BY dates.as_of)
SELECT as_of, dau, mau, CASE WHEN mau = 0 THEN NULL ELSE dau / mau END AS stickiness FROM m
