SELECT setting_id, entity, r.scenario, avg(score) AS score,
       dense_rank() OVER (PARTITION BY setting_id ORDER BY entity) AS row_no,
       dense_rank() OVER (PARTITION BY setting_id ORDER BY r.scenario) AS column_no
FROM view_settings JOIN readings r USING (contest_id)
WHERE score IS NOT NULL AND (sources IS NULL OR list_contains(sources, source))
GROUP BY setting_id, entity, r.scenario
