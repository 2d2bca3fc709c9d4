SELECT creator_id, CAST(created_at AS DATE) AS date,
       count(CASE WHEN is_finished THEN 1 ELSE 0 END) AS finished_count_reference,
       count(CASE WHEN is_finished THEN 1 END) AS finished_count_corrected
FROM app_todo GROUP BY 1, 2
