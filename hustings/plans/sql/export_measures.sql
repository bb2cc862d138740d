SELECT contest_id, row_number() OVER (PARTITION BY contest_id ORDER BY row_id) AS position,
       nullif(COLUMNS(['entity', 'party', 'measure', 'category', 'budget_direction']), ''),
       amount_announced, amount_low, amount_high,
       nullif(COLUMNS(['horizon', 'funding_announced', 'source_url', 'source_date', 'status',
                       'costing_precision', 'funding_identified', 'legal_vehicle', 'eu_constraint',
                       'political_constraint', 'economic_note', 'political_note',
                       'confidence']), '')
FROM measures m WHERE m.category IS NOT NULL
