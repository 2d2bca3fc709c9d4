SELECT * FROM user_export
