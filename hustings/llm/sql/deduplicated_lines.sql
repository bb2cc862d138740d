-- For documents with unique ids.
WITH lines AS (
    SELECT *, trim(line, E' \t\f\r' || chr(11)) AS bare
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
), windows AS (
    SELECT doc_id, line_no, list(bare) OVER three AS content, list(line_no) OVER three AS covered
    FROM lines WHERE bare <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), removed AS (
    SELECT DISTINCT doc_id, unnest(covered) AS line_no, true AS is_removed
    FROM (SELECT * FROM windows WHERE len(content) = 3
          QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1)
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL),
                CASE WHEN bool_or(is_removed) THEN '' END) AS text,
       count(is_removed) AS n_lines_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, line_no)
GROUP BY doc_id
