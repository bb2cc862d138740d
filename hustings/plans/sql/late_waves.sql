WITH waves AS (
    SELECT contest_id, wave_id, min(row_id) AS first_row_id, max(field_end) AS field_end
    FROM observations WHERE wave_id IS NOT NULL GROUP BY ALL
)
SELECT w.*, max(earlier.field_end) AS newest_before,
       max(earlier.field_end - w.field_end) AS days_behind
FROM waves w JOIN waves earlier USING (contest_id)
WHERE earlier.first_row_id < w.first_row_id
GROUP BY ALL HAVING days_behind > 30
