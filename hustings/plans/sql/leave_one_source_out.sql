SELECT contest_id, scenario, entity, source, round(a.score, 9) AS score_all,
       round(w.score, 9) AS score_without, round(w.score - a.score, 9) AS shift, n_rows_without
FROM (SELECT s.*, count(r.row_id) AS n_rows_without,
             CASE WHEN count(score) = count(r.row_id) THEN sum(score * weight) / sum(weight) END
                 AS score
      FROM (SELECT DISTINCT contest_id, scenario, entity, source FROM readings) s
      LEFT JOIN readings r ON r.contest_id = s.contest_id AND r.scenario = s.scenario
                          AND r.entity = s.entity AND r.source <> s.source
      GROUP BY ALL) w
JOIN averages a USING (contest_id, scenario, entity)
