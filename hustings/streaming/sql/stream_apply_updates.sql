SELECT contest_id, scenario_id, entity, update_id, issued_at, withdrawn IS TRUE AS withdrawn,
       scenario, source, field_end, s.number AS score, n.number AS sample_size, n_updates
FROM winning_updates w
JOIN (SELECT contest_id, scenario_id, entity, count(DISTINCT update_id) AS n_updates
      FROM observation_updates GROUP BY ALL) USING (contest_id, scenario_id, entity)
LEFT JOIN decimals s ON s.typed = w.score
LEFT JOIN decimals n ON n.typed = w.sample_size
