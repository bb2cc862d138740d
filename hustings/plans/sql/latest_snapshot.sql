SELECT row_id, contest_id, scenario, position, field_end, source, wave_id, entity, score,
       printf('%.1f %%', score) AS score_label
FROM latest_rows
