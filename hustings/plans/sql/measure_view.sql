WITH selected AS (SELECT * FROM measures WHERE category IS NOT NULL)
SELECT 'comparison' AS view_name, row_id, contest_id, entity, measure, category, budget_direction,
       status, costing_precision, funding_identified, confidence
FROM selected
UNION ALL BY NAME
SELECT 'budget' AS view_name, row_id, contest_id, entity, measure, budget_direction,
       amount_announced, amount_low, amount_high, funding_announced
FROM selected
UNION ALL BY NAME
SELECT 'feasibility' AS view_name, row_id, contest_id, entity, measure, legal_vehicle,
       eu_constraint, political_constraint, funding_identified, costing_precision
FROM selected
