SELECT row_id, contest_id, entity, measure, category, budget_direction, amount_low, amount_high,
       midpoint,
       row_number() OVER (PARTITION BY contest_id ORDER BY round(midpoint, 9), row_id) AS position
FROM measures WHERE category IS NOT NULL AND midpoint IS NOT NULL
