SELECT contest_id, scenario, position, entity, score, count(row_id) AS n_measures,
       count(midpoint) AS n_estimated,
       sum(midpoint) FILTER (budget_direction = 'spending') AS spending,
       sum(midpoint) FILTER (budget_direction = 'revenue') AS revenue,
       sum(midpoint) FILTER (budget_direction = 'forgone revenue') AS forgone_revenue
FROM averages
LEFT JOIN (SELECT * FROM folded_measures
           QUALIFY row_id = min(row_id) OVER (PARTITION BY contest_id, entity, measure))
    USING (contest_id, entity)
WHERE position <= 2 AND score IS NOT NULL GROUP BY ALL
