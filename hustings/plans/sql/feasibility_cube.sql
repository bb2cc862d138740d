SELECT grouping(party, legal_vehicle, eu_constraint, funding_identified) AS rolled_up,
       party, legal_vehicle, eu_constraint, funding_identified, count(*) AS n_measures,
       count(midpoint) AS n_estimated, count(DISTINCT (contest_id, entity)) AS n_candidates
FROM (SELECT contest_id, entity, midpoint,
             coalesce(COLUMNS(['party', 'legal_vehicle', 'eu_constraint', 'funding_identified']),
                      'unknown')
      FROM first_measures)
GROUP BY CUBE (party, legal_vehicle, eu_constraint, funding_identified)
HAVING count(*) > 0
