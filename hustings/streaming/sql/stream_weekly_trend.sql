SELECT contest_id, scenario, entity, date_trunc('week', field_end)::DATE AS week_start,
       CASE WHEN count(score) = count(*) THEN sum(score * weight) / sum(weight) END AS score,
       count(*) AS n_rows
FROM readings WHERE field_end IS NOT NULL GROUP BY ALL
