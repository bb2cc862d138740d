SELECT row_id, contest_id, entity, measure, amount_low, amount_high
FROM measures WHERE midpoint IS NOT NULL
