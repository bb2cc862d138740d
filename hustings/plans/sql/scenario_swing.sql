WITH levels AS (
    SELECT contest_id, wave_id, entity, scenario, avg(score) AS level
    FROM readings WHERE score IS NOT NULL GROUP BY ALL
)
SELECT contest_id, entity, a.scenario AS scenario_a, b.scenario AS scenario_b, count(*) AS n_waves,
       avg(a.level) AS score_a, avg(b.level) AS score_b,
       round(avg(b.level) - avg(a.level), 9) AS swing
FROM levels a JOIN levels b USING (contest_id, wave_id, entity)
WHERE a.scenario < b.scenario GROUP BY ALL
