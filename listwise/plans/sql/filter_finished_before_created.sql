SELECT * FROM app_todo
WHERE finished_at < created_at AND id IS NOT NULL AND description IS NOT NULL
  AND created_at IS NOT NULL AND finished_at IS NOT NULL AND is_finished IS NOT NULL
  AND creator_id IS NOT NULL AND list_id IS NOT NULL
