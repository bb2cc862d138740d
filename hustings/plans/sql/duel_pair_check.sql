SELECT contest_id, duel_id, count(*) AS n_rows, count(DISTINCT entity) AS n_entities,
       round(sum(score), 6) AS total,
       CASE WHEN n_entities < 2 THEN 'missing_side'
            WHEN n_rows > 2 THEN 'extra_rows'
            WHEN count(score) < n_rows THEN 'missing_score'
            WHEN total NOT BETWEEN 99.5 AND 100.5 THEN 'bad_total'
            WHEN count(DISTINCT (sample_size, undecided_pct)) > 1 THEN 'base_differs'
            ELSE 'ok' END AS status
FROM duel_rows WHERE duel_id IS NOT NULL GROUP BY contest_id, duel_id
