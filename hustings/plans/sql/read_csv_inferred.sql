SELECT file_id, column_no, nullif(column_name, '') AS column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count(cell) = count(try_cast(cell AS BIGINT))
             AND bool_and(regexp_full_match(cell, ' *[+-]?\d+ *')) THEN 'bigint'
            WHEN count(cell) = count(number) THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(cell) AS n_values
FROM (SELECT file_id, generate_subscripts(header, 1) AS column_no, unnest(header) AS column_name
      FROM csv_versions WHERE kind IN ('measures', 'indicators'))
LEFT JOIN (SELECT * FROM csv_cells WHERE cell <> 'NaN') USING (file_id, column_no)
GROUP BY ALL
