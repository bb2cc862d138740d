WITH sides AS (
    SELECT *, first(entity) OVER (PARTITION BY contest_id, duel_id ORDER BY row_id) AS entity_a
    FROM duel_rows WHERE duel_id IS NOT NULL AND entity IS NOT NULL AND score IS NOT NULL
)
SELECT contest_id, duel_id, entity_a, arg_min(score, row_id) AS score_a,
       arg_min(entity, row_id) FILTER (entity <> entity_a) AS entity_b,
       arg_min(score, row_id) FILTER (entity <> entity_a) AS score_b,
       entity_b IS NOT NULL AS complete, abs(score_a - score_b) AS margin,
       CASE WHEN score_a > score_b THEN entity_a WHEN score_b > score_a THEN entity_b END AS winner
FROM sides GROUP BY contest_id, duel_id, entity_a
