SELECT *, lag(field_end) OVER history AS previous_date, lag(score) OVER history AS previous_score,
       round(score - lag(score) OVER history, 9) AS delta
FROM (SELECT contest_id, scenario, entity, source, field_end,
             CASE WHEN count(score) = count(*) THEN sum(score * weight) / sum(weight) END AS score
      FROM readings WHERE field_end IS NOT NULL GROUP BY ALL)
WINDOW history AS (PARTITION BY contest_id, scenario, entity, source ORDER BY field_end)
