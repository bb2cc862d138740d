SELECT file_id, record_no, contest_id, days['published_on'] AS published_on,
       days['field_start'] AS field_start, days['field_end'] AS field_end,
       texts['source'] AS source, texts['sponsor'] AS sponsor, texts['wave_id'] AS wave_id,
       texts['scenario_id'] AS scenario_id, texts['scenario'] AS scenario,
       texts['entity'] AS entity, numbers['score'] AS score, numbers['sample_size'] AS sample_size,
       texts['coverage'] AS coverage, texts['source_url'] AS source_url,
       sqrt(greatest(coalesce(numbers['sample_size'], 1000), 1)) AS weight,
       coalesce(a.entity_norm, texts['entity']) AS entity_norm
FROM csv_records LEFT JOIN entity_aliases a ON a.label = texts['entity']
WHERE kind = 'observations'
