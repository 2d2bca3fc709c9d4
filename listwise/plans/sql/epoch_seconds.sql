SELECT id, make_timestamp(registration_dt * 1000000) AS registration_ts,
       make_timestamp(last_login_dt * 1000000) AS last_login_ts
FROM user_export
