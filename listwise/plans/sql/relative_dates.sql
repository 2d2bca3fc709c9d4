SELECT DATE '2026-12-01' AS today, TIMESTAMP '2026-12-01 00:00:00' AS now,
       CAST(DATE '2026-12-01' - INTERVAL 36 MONTH AS DATE) AS three_years_ago
FROM (SELECT count(*) FROM app_user)
