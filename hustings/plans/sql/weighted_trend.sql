SELECT contest_id, scenario, entity, field_end,
       CASE WHEN count(score) = count(*) THEN sum(score * weight) / sum(weight) END AS score
FROM readings JOIN peaks USING (contest_id, scenario, entity)
WHERE position <= 4 AND field_end IS NOT NULL GROUP BY ALL
