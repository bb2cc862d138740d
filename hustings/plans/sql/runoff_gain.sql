SELECT d.row_id, r.scenario, contest_id, source, entity, r.field_end AS first_round_date,
       avg(r.score) AS first_round_score, d.score AS runoff_score,
       round(d.score - avg(r.score), 9) AS gain
FROM scored_sides d JOIN readings r USING (contest_id, source, entity)
WHERE r.field_end <= d.field_end AND r.score IS NOT NULL
GROUP BY d.row_id, r.scenario, contest_id, source, entity, r.field_end, d.score
QUALIFY r.field_end = max(r.field_end) OVER (PARTITION BY d.row_id)
