SELECT ['source_month', 'source', 'month', 'all'][1 + grouping(source, month)] AS level,
       source, month, count(*) AS n_rows, count(DISTINCT source) AS n_sources,
       count(DISTINCT contest_id) AS n_contests,
       count(DISTINCT (contest_id, wave_id)) FILTER (wave_id IS NOT NULL) AS n_waves
FROM (SELECT *, date_trunc('month', field_end)::DATE AS month FROM observations
      WHERE source IS NOT NULL AND field_end IS NOT NULL)
GROUP BY CUBE (source, month)
