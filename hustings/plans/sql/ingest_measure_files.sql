SELECT file_id, record_no, contest_id, texts['entity'] AS entity, texts['party'] AS party,
       texts['measure'] AS measure, texts['category'] AS category,
       texts['budget_direction'] AS budget_direction,
       numbers['amount_announced'] AS amount_announced, numbers['amount_low'] AS amount_low,
       numbers['amount_high'] AS amount_high, texts['horizon'] AS horizon,
       texts['funding_announced'] AS funding_announced, texts['source_url'] AS source_url,
       texts['source_date'] AS source_date, texts['status'] AS status,
       texts['costing_precision'] AS costing_precision,
       texts['funding_identified'] AS funding_identified, texts['legal_vehicle'] AS legal_vehicle,
       texts['eu_constraint'] AS eu_constraint,
       texts['political_constraint'] AS political_constraint,
       texts['economic_note'] AS economic_note, texts['political_note'] AS political_note,
       texts['confidence'] AS confidence
FROM csv_records WHERE kind = 'measures'
