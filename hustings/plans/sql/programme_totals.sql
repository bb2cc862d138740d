SELECT contest_id, entity, coalesce(budget_direction, 'undetermined') AS budget_direction,
       count(*) AS n_measures, count(midpoint) AS n_estimated,
       sum(coalesce(amount_low, amount_high)) AS total_low,
       sum(coalesce(amount_high, amount_low)) AS total_high, sum(midpoint) AS total_midpoint
FROM first_measures GROUP BY ALL
