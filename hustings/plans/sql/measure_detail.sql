SELECT contest_id, entity, measure, row_id, budget_direction, costing_precision, funding_identified,
       status, economic_note, political_note, legal_vehicle, eu_constraint, source_url
FROM measures WHERE category IS NOT NULL AND entity IS NOT NULL AND measure IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY contest_id, entity, measure)
