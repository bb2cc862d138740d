SELECT row_id, contest_id, field_end, scenario, entity, score FROM prepared
ORDER BY field_end DESC NULLS LAST, scenario NULLS LAST, score DESC NULLS LAST, row_id
