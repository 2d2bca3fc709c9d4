SELECT 'user_name' AS column_name, user_name AS shared_value, count(*) AS occurrences FROM app_user
WHERE user_name IS NOT NULL GROUP BY user_name HAVING count(*) > 1
UNION ALL
SELECT 'email', email, count(*) FROM app_user WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
