WITH updates AS (
    SELECT contest_id, scenario_id, entity,
           row_number() OVER (PARTITION BY contest_id, scenario_id, entity
                              ORDER BY issued_at, update_id) AS version,
           update_id, issued_at AS valid_from, number AS score, withdrawn IS TRUE AS withdrawn
    FROM (SELECT DISTINCT * FROM observation_updates) LEFT JOIN decimals ON typed = score
    WHERE scenario_id IS NOT NULL AND entity IS NOT NULL
), versions AS (
    SELECT * FROM updates
    UNION ALL
    SELECT contest_id, scenario_id, entity, 0, NULL, NULL, first(score ORDER BY row_id), false
    FROM prepared SEMI JOIN updates USING (contest_id, scenario_id, entity)
    GROUP BY contest_id, scenario_id, entity
)
SELECT contest_id, scenario_id, entity, version, update_id, valid_from,
       lead(valid_from) OVER history AS valid_to, score, withdrawn,
       lead(version) OVER history IS NULL AND NOT withdrawn AS is_current
FROM versions
WINDOW history AS (PARTITION BY contest_id, scenario_id, entity ORDER BY version)
