SELECT contest_id, scenario, position, row_id, field_end, entity, score
FROM latest_rows WHERE position <= 2
