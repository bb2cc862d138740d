SELECT contest_id, scenario, entity,
       CASE WHEN count(score) = count(*) THEN sum(score * weight) / sum(weight) END AS score,
       count(*) AS n_rows, count(DISTINCT scenario_id) AS n_readings, max(field_end) AS latest_date
FROM readings GROUP BY ALL
