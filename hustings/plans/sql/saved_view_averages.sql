SELECT *, row_number() OVER (PARTITION BY setting_id
                             ORDER BY round(score, 9) DESC NULLS LAST, entity) AS position
FROM (SELECT setting_id, entity, contest_id, scenario,
             CASE WHEN count(score) = count(*) THEN sum(score * weight) / sum(weight) END AS score,
             count(DISTINCT scenario_id) AS n_readings
      FROM view_readings GROUP BY ALL)
