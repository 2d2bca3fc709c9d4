SELECT count(*) AS new_registrations FROM app_user
WHERE CAST(registration_dt AS DATE) BETWEEN DATE '2026-12-01' - INTERVAL 7 DAY AND DATE '2026-12-01' - INTERVAL 1 DAY
