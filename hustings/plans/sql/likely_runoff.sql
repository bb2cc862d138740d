SELECT a.contest_id, a.scenario, a.entity AS first_entity, b.entity AS second_entity,
       count(m.row_id) AS n_questions, avg(m.score) AS first_runoff_score,
       avg(m.rival_score) AS second_runoff_score
FROM averages a
JOIN averages b ON a.contest_id = b.contest_id AND a.scenario = b.scenario
LEFT JOIN matchups m ON m.contest_id = a.contest_id AND m.entity = a.entity AND m.rival = b.entity
WHERE a.position = 1 AND b.position = 2 AND b.score IS NOT NULL
GROUP BY ALL
