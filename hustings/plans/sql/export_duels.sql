SELECT contest_id, row_number() OVER (PARTITION BY contest_id ORDER BY row_id) AS position,
       published_on, field_start, field_end,
       nullif(COLUMNS(['source', 'sponsor', 'duel_id', 'duel', 'entity']), ''),
       score, sample_size, undecided_pct, nullif(source_url, '') AS source_url
FROM duel_rows
