SELECT contest_id, scenario, entity, max(field_end) AS latest_date,
       CASE WHEN count(score) = count(*) THEN sum(score * faded) / sum(faded) END AS score,
       CASE WHEN count(score) = count(*) THEN sum(score * weight) / sum(weight) END AS flat_score,
       count(*) AS n_rows
FROM (SELECT *, weight * pow(0.5, (max(field_end) OVER series - field_end) / 30) AS faded
      FROM readings WHERE field_end IS NOT NULL
      WINDOW series AS (PARTITION BY contest_id, scenario, entity))
GROUP BY ALL
