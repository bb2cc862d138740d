SELECT contest_id, duel, entity, avg(score) AS score,
       dense_rank() OVER (PARTITION BY contest_id ORDER BY duel) AS row_no,
       dense_rank() OVER (PARTITION BY contest_id ORDER BY entity) AS column_no
FROM duel_rows WHERE duel IS NOT NULL AND entity IS NOT NULL AND score IS NOT NULL
GROUP BY contest_id, duel, entity
