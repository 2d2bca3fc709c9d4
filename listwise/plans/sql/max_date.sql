SELECT creator_id, max(CAST(created_at AS DATE)) AS last_date FROM app_todo GROUP BY creator_id
