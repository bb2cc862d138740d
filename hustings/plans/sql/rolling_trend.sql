SELECT contest_id, scenario, entity, d.field_end,
       CASE WHEN count(score) = count(*) THEN sum(score * weight) / sum(weight) END AS score,
       count(*) AS n_rows, count(DISTINCT source) AS n_sources
FROM (SELECT DISTINCT contest_id, scenario, entity, field_end FROM readings) d
JOIN readings r USING (contest_id, scenario, entity)
WHERE d.field_end - r.field_end BETWEEN 0 AND 27 GROUP BY ALL
