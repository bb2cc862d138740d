SELECT contest_id, scenario_id, count(*) AS n_rows, count(DISTINCT entity) AS n_entities,
       count(*) FILTER (score IS NULL) AS n_missing, round(sum(score), 6) AS total,
       CASE WHEN n_missing > 0 THEN 'missing_score'
            WHEN n_entities <> n_rows THEN 'bad_entities'
            WHEN total BETWEEN 99.5 AND 100.5 THEN 'ok'
            WHEN total > 100.5 THEN 'over'
            WHEN bool_or(coverage = 'partial') THEN 'partial'
            ELSE 'under' END AS status
FROM prepared WHERE scenario_id IS NOT NULL GROUP BY contest_id, scenario_id
