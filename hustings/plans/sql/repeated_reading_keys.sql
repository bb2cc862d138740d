SELECT contest_id, scenario_id, entity_norm AS entity, count(*) AS n_rows,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id, min(score) AS min_score,
       max(score) AS max_score, count(DISTINCT [score]) > 1 AS conflicting
FROM prepared WHERE scenario_id IS NOT NULL AND entity_norm IS NOT NULL
GROUP BY ALL HAVING n_rows > 1
