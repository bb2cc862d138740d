SELECT contest_id, entity AS entity_a, rival AS entity_b,
       sum(score * weight) / sum(weight) AS score_a,
       sum(rival_score * rival_weight) / sum(rival_weight) AS score_b,
       round(score_a - score_b, 9) AS margin, count(*) AS n_questions,
       count(*) FILTER (score > rival_score) AS wins_a,
       count(*) FILTER (score < rival_score) AS wins_b,
       greatest(max(field_end), max(rival_field_end)) AS latest_date
FROM matchups WHERE entity < rival GROUP BY contest_id, entity, rival
