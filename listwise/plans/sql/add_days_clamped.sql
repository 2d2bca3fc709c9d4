SELECT id AS user_id,
       CASE WHEN registration_dt IS NULL THEN NULL
            ELSE least(registration_dt + INTERVAL 30 DAY, TIMESTAMP '2026-12-01 00:00:00') END AS login_estimate
FROM app_user
