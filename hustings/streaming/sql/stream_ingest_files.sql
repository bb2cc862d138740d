SELECT contest_id, record_no, file_id, days['field_end'] AS field_end, texts['source'] AS source,
       texts['wave_id'] AS wave_id, texts['scenario_id'] AS scenario_id,
       texts['scenario'] AS scenario, texts['entity'] AS entity, numbers['score'] AS score,
       numbers['sample_size'] AS sample_size
FROM csv_records
WHERE kind = 'observations' AND file_id IN (SELECT file_id FROM csv_versions WHERE age = 1)
