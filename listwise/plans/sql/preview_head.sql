SELECT * FROM app_user ORDER BY id LIMIT 20
