WITH weeks AS (
    SELECT contest_id, scenario, entity, date_trunc('week', field_end)::DATE AS week_start,
           sum(score * weight) / sum(weight) AS score, count(*) AS n_rows
    FROM readings WHERE score IS NOT NULL AND field_end IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT contest_id, scenario, entity,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM weeks GROUP BY contest_id, scenario, entity
)
SELECT c.*, score, CASE WHEN c.week_start = w.week_start THEN n_rows ELSE 0 END AS n_rows,
       (c.week_start - w.week_start) // 7 AS weeks_stale
FROM calendar c ASOF JOIN weeks w USING (contest_id, scenario, entity, week_start)
