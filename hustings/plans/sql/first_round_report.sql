SELECT contest_id, scenario, n_sources, n_waves, latest_date,
       strftime(latest_date, '%d/%m/%Y') AS latest_label,
       a.entity AS first_entity, a.score AS first_score,
       b.entity AS second_entity, b.score AS second_score
FROM (SELECT contest_id, scenario, count(DISTINCT source) AS n_sources,
             count(DISTINCT wave_id) AS n_waves, max(field_end) AS latest_date
      FROM race_rows GROUP BY ALL)
LEFT JOIN (SELECT * FROM latest_rows WHERE position = 1) a USING (contest_id, scenario)
LEFT JOIN (SELECT * FROM latest_rows WHERE position = 2) b USING (contest_id, scenario)
