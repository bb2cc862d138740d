WITH lines AS (
    SELECT setting_id, entity FROM view_readings GROUP BY setting_id, entity
    QUALIFY row_number() OVER (PARTITION BY setting_id
                               ORDER BY max(score) DESC NULLS LAST, entity) <= 4
)
SELECT setting_id, entity, field_end,
       CASE WHEN count(score) = count(*) THEN sum(score * weight) / sum(weight) END AS score
FROM view_readings SEMI JOIN lines USING (setting_id, entity)
WHERE field_end IS NOT NULL GROUP BY ALL
