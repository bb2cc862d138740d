SELECT *, row_number() OVER (PARTITION BY contest_id, facet, scope ORDER BY value) AS position
FROM (SELECT contest_id, 'source' AS facet, '' AS scope, source AS value FROM observations
      UNION SELECT contest_id, 'category', '', category FROM measures
      UNION SELECT contest_id, 'entity', scenario, entity FROM readings)
WHERE value IS NOT NULL
