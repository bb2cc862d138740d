WITH compared AS (
    SELECT contest_id, file_id,
           lag(file_id) OVER (PARTITION BY contest_id ORDER BY file_id) AS previous_file_id
    FROM csv_versions WHERE kind = 'observations'
    QUALIFY previous_file_id IS NOT NULL
), firsts AS (
    SELECT file_id AS read_from, texts['scenario_id'] AS scenario_id, texts['entity'] AS entity,
           first(numbers['score'] ORDER BY record_no) AS score
    FROM csv_records WHERE scenario_id IS NOT NULL AND entity IS NOT NULL
    GROUP BY ALL
)
SELECT file_id, scenario_id, entity, contest_id, previous_file_id,
       CASE WHEN older.read_from IS NULL THEN 'added'
            WHEN newer.read_from IS NULL THEN 'removed'
            WHEN older.score IS DISTINCT FROM newer.score THEN 'rescored' END AS change_type,
       older.score AS old_score, newer.score AS new_score
FROM (SELECT * FROM compared JOIN firsts ON read_from = file_id) newer
FULL JOIN (SELECT * FROM compared JOIN firsts ON read_from = previous_file_id) older
    USING (file_id, scenario_id, entity, contest_id, previous_file_id)
WHERE change_type IS NOT NULL
