WITH typed AS (
  SELECT *, translate(regexp_replace(email, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mail
  FROM app_user),
person AS (
  SELECT id, registration_dt, last_login_dt,
         min(id) OVER (PARTITION BY coalesce(nullif(mail, ''), '#' || id)) AS user_id
  FROM typed),
made AS (SELECT user_id, count(*) AS n FROM app_list JOIN person ON creator_id = person.id GROUP BY ALL),
wrote AS (SELECT user_id, count(*) AS n FROM app_todo JOIN person ON creator_id = person.id GROUP BY ALL)
SELECT user_id, count(*) AS accounts, min(registration_dt) AS registration_dt, max(last_login_dt) AS last_login_dt,
       coalesce(any_value(made.n), 0) AS lists, coalesce(any_value(wrote.n), 0) AS todos
FROM person LEFT JOIN made USING (user_id) LEFT JOIN wrote USING (user_id) GROUP BY user_id
