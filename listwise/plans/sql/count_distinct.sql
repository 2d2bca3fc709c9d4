SELECT creator_id, CAST(created_at AS DATE) AS date, count(DISTINCT list_id) AS list_count
FROM app_todo GROUP BY 1, 2
