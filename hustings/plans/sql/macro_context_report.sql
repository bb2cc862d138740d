SELECT row_id, contest_id, row_number() OVER (PARTITION BY contest_id ORDER BY row_id) AS position,
       indicator, value, unit, value::VARCHAR || coalesce(' ' || unit, '') AS label, source,
       source_url
FROM indicators
