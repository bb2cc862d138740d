SELECT contest_id, facet,
       row_number() OVER (PARTITION BY contest_id, facet ORDER BY min(row_id)) AS position,
       value, min(row_id) AS first_row_id
FROM (SELECT contest_id, 'duel' AS facet, duel AS value, row_id FROM duels
      UNION ALL SELECT contest_id, 'entity', entity, row_id FROM measures)
GROUP BY contest_id, facet, value
