WITH leaders AS (
    SELECT contest_id, scenario, field_end, first(entity ORDER BY score DESC, entity) AS entity
    FROM (SELECT contest_id, scenario, field_end, entity,
                 round(sum(score * weight) / sum(weight), 9) AS score
          FROM readings WHERE score IS NOT NULL AND field_end IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY contest_id, scenario ORDER BY field_end)
            - row_number() OVER (PARTITION BY contest_id, scenario, entity ORDER BY field_end)
              AS island
    FROM leaders
)
SELECT contest_id, scenario,
       row_number() OVER (PARTITION BY contest_id, scenario ORDER BY min(field_end)) AS spell_no,
       entity, min(field_end) AS first_date, max(field_end) AS last_date, count(*) AS n_days
FROM islands GROUP BY contest_id, scenario, entity, island
