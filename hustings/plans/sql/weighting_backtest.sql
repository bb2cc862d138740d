WITH usable AS (
    SELECT * FROM readings
    WHERE score BETWEEN 0 AND 100 AND field_end IS NOT NULL AND published_on IS NOT NULL
), histories AS (
    -- Ages count from a history's newest day, which scales all its weights alike.
    SELECT contest_id, r.row_id, r.score, h.score AS earlier_score,
           greatest(coalesce(h.sample_size, 1000), 1) AS n,
           max(h.field_end) OVER (PARTITION BY r.row_id) - h.field_end AS age
    FROM usable r JOIN usable h USING (contest_id, scenario, entity)
    WHERE h.field_end < r.field_end AND h.published_on < r.field_end
), errors AS (
    SELECT contest_id, size_power, half_life_days, score - sum(w * earlier_score) / sum(w) AS error
    FROM (SELECT *, pow(n, size_power)
                    * if(half_life_days = 0, 1, pow(0.5, age / half_life_days)) AS w
          FROM histories,
               unnest([0, 0.5, 1]::DOUBLE[]) AS powers(size_power),
               unnest([0, 7, 30, 90]::BIGINT[]) AS half_lives(half_life_days))
    GROUP BY contest_id, size_power, half_life_days, row_id, score
)
SELECT *, row_number() OVER (PARTITION BY contest_id
                             ORDER BY rmse, size_power, half_life_days) AS position
FROM (SELECT contest_id, size_power, half_life_days, count(*) AS n_tested,
             round(sqrt(avg(error * error)), 9) AS rmse
      FROM errors GROUP BY ALL)
