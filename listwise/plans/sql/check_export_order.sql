SELECT id, registration_dt, last_login_dt FROM user_export WHERE last_login_dt < registration_dt
