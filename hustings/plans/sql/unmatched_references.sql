WITH uses (contest_id, id, link, value, domain, name) AS (
    SELECT contest_id, row_id, 'duel_entity', entity, 'polled', coalesce(entity_norm, entity)
    FROM duels LEFT JOIN entity_aliases ON label = entity
    UNION SELECT contest_id, row_id, 'measure_entity', entity, 'polled', coalesce(entity_norm, entity)
    FROM policy_measures LEFT JOIN entity_aliases ON label = entity
    UNION SELECT contest_id, setting_id, 'view_focus', focus_entity AS v, 'polled', v
    FROM view_settings
    UNION SELECT contest_id, setting_id, 'view_scenario', scenario AS v, 'scenarios', v
    FROM view_settings
    UNION SELECT contest_id, setting_id, 'view_source', v, 'sources', v
    FROM view_settings, unnest(sources) AS chosen(v)
    UNION SELECT contest_id, setting_id, 'view_entity', v, 'proposing', v
    FROM view_settings, unnest(entities) AS chosen(v)
    UNION SELECT contest_id, setting_id, 'view_category', v, 'categories', v
    FROM view_settings, unnest(categories) AS chosen(v)
), known (contest_id, domain, name) AS (
    SELECT contest_id, 'polled', entity_norm FROM prepared
    UNION SELECT contest_id, 'scenarios', scenario FROM observations
    UNION SELECT contest_id, 'sources', source FROM observations
    UNION SELECT contest_id, 'proposing', entity FROM policy_measures
    UNION SELECT contest_id, 'categories', category FROM policy_measures
)
SELECT contest_id, link, value, count(*) AS n_rows, min(id) AS first_id
FROM uses ANTI JOIN known USING (contest_id, domain, name)
WHERE value IS NOT NULL
GROUP BY ALL
