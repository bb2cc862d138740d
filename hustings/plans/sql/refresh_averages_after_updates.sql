WITH stages AS (
    SELECT 'before' AS stage, contest_id, scenario, entity, score, weight FROM readings
    UNION ALL
    SELECT 'after', contest_id, scenario, coalesce(a.entity_norm, entity), s.number,
           sqrt(greatest(coalesce(n.number, 1000), 1))
    FROM merged_observations
    LEFT JOIN decimals s ON s.typed = score
    LEFT JOIN decimals n ON n.typed = sample_size
    LEFT JOIN entity_aliases a ON a.label = entity
    WHERE scenario IS NOT NULL AND source IS NOT NULL AND entity IS NOT NULL
)
SELECT contest_id, scenario, entity,
       max(score) FILTER (stage = 'before') AS score_before,
       max(score) FILTER (stage = 'after') AS score_after,
       coalesce(max(n_rows) FILTER (stage = 'before'), 0) AS n_before,
       coalesce(max(n_rows) FILTER (stage = 'after'), 0) AS n_after
FROM (SELECT stage, contest_id, scenario, entity, count(*) AS n_rows,
             CASE WHEN count(score) = count(*) THEN sum(score * weight) / sum(weight) END AS score
      FROM stages GROUP BY ALL)
GROUP BY ALL
