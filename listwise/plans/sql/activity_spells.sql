WITH d AS (SELECT DISTINCT creator_id AS user_id, CAST(created_at AS DATE) AS day FROM app_todo
           WHERE CAST(created_at AS DATE) < DATE '2026-12-01' AND creator_id IS NOT NULL),
p AS (SELECT *, lag(day) OVER (PARTITION BY user_id ORDER BY day) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR day - prev > 30 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY day) AS spell FROM p)
SELECT user_id, min(day) AS spell_start, max(day) AS spell_end, CAST(count(*) AS INTEGER) AS active_days
FROM s GROUP BY user_id, spell
