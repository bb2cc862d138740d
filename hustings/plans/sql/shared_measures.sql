SELECT contest_id,
       trim(regexp_replace(lower(measure), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS title,
       count(DISTINCT entity) AS n_entities, count(*) AS n_rows,
       arg_min(entity, row_id) AS first_entity, min(midpoint) AS min_midpoint,
       max(midpoint) AS max_midpoint
FROM folded_measures WHERE title <> '' GROUP BY ALL HAVING n_entities > 1
