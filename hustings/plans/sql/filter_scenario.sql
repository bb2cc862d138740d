SELECT row_id, contest_id, field_end, source, wave_id, scenario_id, scenario, entity, score
FROM prepared
WHERE scenario = 'united centre' AND source IN ('Orvanix', 'Kelmétra', 'Édravox')
