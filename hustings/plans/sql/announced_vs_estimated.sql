SELECT row_id, contest_id, entity, measure, budget_direction, amount_announced,
       least(amount_low, amount_high) AS range_low, greatest(amount_low, amount_high) AS range_high,
       CASE WHEN amount_announced < range_low THEN 'below'
            WHEN amount_announced > range_high THEN 'above' ELSE 'within' END AS verdict,
       CASE verdict WHEN 'below' THEN amount_announced - range_low
                    WHEN 'above' THEN amount_announced - range_high ELSE 0 END AS gap
FROM measures WHERE amount_announced IS NOT NULL AND midpoint IS NOT NULL
