SELECT DISTINCT * FROM app_todo
