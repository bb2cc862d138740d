WITH expected(kind, names) AS (VALUES
    ('observations', ['published_on', 'field_start', 'field_end', 'source', 'sponsor', 'wave_id',
                      'scenario_id', 'scenario', 'entity', 'score', 'sample_size', 'coverage',
                      'source_url']),
    ('duels', ['published_on', 'field_start', 'field_end', 'source', 'sponsor', 'duel_id', 'duel',
               'entity', 'score', 'sample_size', 'undecided_pct', 'source_url']),
    ('measures', ['entity', 'party', 'measure', 'category', 'budget_direction', 'amount_announced',
                  'amount_low', 'amount_high', 'horizon', 'funding_announced', 'source_url',
                  'source_date', 'status', 'costing_precision', 'funding_identified',
                  'legal_vehicle', 'eu_constraint', 'political_constraint', 'economic_note',
                  'political_note', 'confidence']),
    ('indicators', ['indicator', 'value', 'unit', 'source', 'source_url']),
    ('changes', ['changed_on', 'kind', 'description']))
SELECT f.file_id, f.contest_id, f.kind,
       CASE WHEN names IS NULL THEN 'unknown_kind'
            WHEN header IS NULL THEN 'empty'
            WHEN NOT list_has_all(header, names) THEN 'incomplete'
            ELSE 'ok' END AS status,
       coalesce(n_loaded, 0) AS n_loaded, coalesce(n_rejected, 0) AS n_rejected
FROM csv_files f LEFT JOIN expected USING (kind) LEFT JOIN csv_versions USING (file_id)
