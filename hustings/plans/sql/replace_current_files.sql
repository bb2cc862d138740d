SELECT contest_id, kind, max(file_id) AS file_id, count(*) AS n_versions,
       max(n_loaded) FILTER (age = 1) AS n_rows,
       max(file_id) FILTER (age = 2) AS previous_file_id,
       max(n_loaded) FILTER (age = 2) AS previous_rows
FROM csv_versions GROUP BY ALL
