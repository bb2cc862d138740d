SELECT row_id, contest_id, scenario, entity, field_end, source, score
FROM readings JOIN peaks USING (contest_id, scenario, entity)
WHERE position <= 8
