SELECT contest_id, wave_id, count(*) AS n_rows, min(row_id) AS first_row_id,
       min(published_on) AS published_on
FROM observations
ANTI JOIN (SELECT contest_id, unnest(regexp_extract_all(description, '[A-Za-z0-9-]+')) AS wave_id
           FROM change_log) USING (contest_id, wave_id)
WHERE wave_id IS NOT NULL GROUP BY ALL
