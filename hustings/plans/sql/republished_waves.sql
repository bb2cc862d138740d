SELECT contest_id, wave_id,
       first(wave_id) OVER (PARTITION BY contest_id, content ORDER BY first_row_id)
           AS original_wave_id,
       len(content) AS n_values
FROM (SELECT contest_id, wave_id, min(row_id) AS first_row_id,
             list_sort(list(DISTINCT (source, field_end, scenario, entity, score))) AS content
      FROM prepared WHERE wave_id IS NOT NULL GROUP BY ALL)
QUALIFY wave_id <> original_wave_id
