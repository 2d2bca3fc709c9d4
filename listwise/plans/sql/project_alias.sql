SELECT id AS user_id, registration_dt, CAST(last_login_dt AS DATE) AS last_login_date FROM app_user
