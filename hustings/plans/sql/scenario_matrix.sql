SELECT contest_id, entity, scenario, avg(score) AS score,
       dense_rank() OVER (PARTITION BY contest_id ORDER BY entity) AS row_no,
       dense_rank() OVER (PARTITION BY contest_id ORDER BY scenario) AS column_no
FROM readings WHERE score IS NOT NULL
GROUP BY contest_id, entity, scenario
