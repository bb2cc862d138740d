SELECT contest_id, scenario, entity,
       CASE WHEN count(score) = count(*) THEN sum(score * weight) / sum(weight) END AS score,
       count(DISTINCT scenario_id) AS n_readings, file_id
FROM (SELECT file_id, contest_id, texts['scenario'] AS scenario,
             texts['scenario_id'] AS scenario_id, numbers['score'] AS score,
             coalesce(a.entity_norm, texts['entity']) AS entity,
             sqrt(greatest(coalesce(numbers['sample_size'], 1000), 1)) AS weight
      FROM csv_records LEFT JOIN entity_aliases a ON a.label = texts['entity']
      WHERE kind = 'observations' AND texts['source'] IS NOT NULL
        AND file_id IN (SELECT file_id FROM csv_versions WHERE age = 1))
WHERE scenario IS NOT NULL AND entity IS NOT NULL
GROUP BY ALL
