SELECT setting_id, row_id, contest_id, entity, measure, category, budget_direction
FROM view_settings JOIN measures USING (contest_id)
WHERE (entities IS NULL OR list_contains(entities, entity))
  AND (categories IS NULL AND category IS NOT NULL OR list_contains(categories, category))
