SELECT contest_id, scenario, entity, d.published_on,
       CASE WHEN count(score) = count(*) THEN sum(score * weight) / sum(weight) END AS score,
       count(DISTINCT scenario_id) AS n_readings
FROM (SELECT DISTINCT contest_id, scenario, entity, published_on FROM readings) d
JOIN readings r USING (contest_id, scenario, entity)
WHERE r.published_on <= d.published_on GROUP BY ALL
