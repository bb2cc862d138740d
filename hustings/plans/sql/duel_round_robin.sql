SELECT contest_id, entity, count(*) AS n_opponents, count(*) FILTER (own > other) AS wins,
       count(*) FILTER (own = other) AS ties, count(*) FILTER (own < other) AS losses,
       wins = count(*) OVER (PARTITION BY contest_id) - 1 AS beats_all
FROM (SELECT contest_id, entity, rival, round(avg(score), 9) AS own,
             round(avg(rival_score), 9) AS other
      FROM matchups GROUP BY ALL)
GROUP BY contest_id, entity
