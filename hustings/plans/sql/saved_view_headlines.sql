WITH view_rows AS (
    SELECT * FROM view_settings JOIN race_rows USING (contest_id, scenario)
    WHERE sources IS NULL OR list_contains(sources, source)
), latest AS (
    SELECT setting_id, entity, score,
           row_number() OVER (PARTITION BY setting_id ORDER BY score DESC NULLS LAST, row_id)
               AS position
    FROM (SELECT * FROM view_rows
          QUALIFY field_end = max(field_end) OVER (PARTITION BY setting_id))
)
SELECT setting_id, contest_id, scenario, n_sources, n_waves, latest_date,
       strftime(latest_date, '%d/%m/%Y') AS latest_label,
       a.entity AS first_entity, a.score AS first_score,
       b.entity AS second_entity, b.score AS second_score
FROM (SELECT setting_id, contest_id, scenario, count(DISTINCT source) AS n_sources,
             count(DISTINCT wave_id) AS n_waves, max(field_end) AS latest_date
      FROM view_rows GROUP BY ALL)
LEFT JOIN (SELECT * FROM latest WHERE position = 1) a USING (setting_id)
LEFT JOIN (SELECT * FROM latest WHERE position = 2) b USING (setting_id)
