SELECT setting_id, row_id, entity, field_end, score, source, weight, sponsor, coverage
FROM view_readings
QUALIFY entity = coalesce(focus_entity, min(entity) OVER (PARTITION BY setting_id))
