WITH cells AS (
    SELECT contest_id, duel, entity, avg(score) AS score
    FROM duel_rows WHERE duel IS NOT NULL AND entity IS NOT NULL AND score IS NOT NULL GROUP BY ALL
)
SELECT contest_id, duel, list(entity ORDER BY entity) AS entities,
       list(score ORDER BY entity) AS scores
FROM (SELECT DISTINCT contest_id, duel FROM cells)
JOIN (SELECT DISTINCT contest_id, entity FROM cells) USING (contest_id)
LEFT JOIN cells USING (contest_id, duel, entity)
GROUP BY contest_id, duel
