-- The terms that the definitions in this folder share.
WITH
-- Delivered CSV: a line end closes a record when an even number of quotes lies before it.
csv_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_id, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS lines
          FROM csv_files)
),
csv_texts AS (
    SELECT file_id, min(line_no) AS line_no,
           regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '\r$', '') AS record
    FROM (SELECT *, count(*) FILTER (quotes % 2 = 0) OVER (
                     PARTITION BY file_id ORDER BY line_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed
          FROM (SELECT *, sum(len(string_split(line, '"')) - 1) OVER (
                           PARTITION BY file_id ORDER BY line_no) AS quotes
                FROM csv_lines))
    GROUP BY file_id, closed
),
csv_fields AS (
    SELECT file_id, row_number() OVER in_file - 1 AS record_no, fields,
           first(fields) OVER in_file AS header
    FROM (SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
                     FOR f IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
                    ] AS fields
          FROM csv_texts WHERE record <> '')
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
),
csv_cells AS (
    SELECT *,
           CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001'
                THEN try_cast(cell AS DATE) END AS day
    FROM (SELECT file_id, record_no, column_no, header[column_no] AS name,
                 nullif(fields[column_no], '') AS cell
          FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM csv_fields
                WHERE record_no > 0 AND len(fields) <= len(header)))
),
-- Accepted records, with each field by name as text, as a number and as a day.
csv_records AS (
    SELECT file_id, record_no, contest_id, kind, map(list(name), list(cell)) AS texts,
           map(list(name), list(number)) AS numbers, map(list(name), list(day)) AS days
    FROM csv_cells JOIN csv_files USING (file_id)
    GROUP BY file_id, record_no, contest_id, kind
),
-- Files of a known kind that have a header; age 1 is the current version.
csv_versions AS (
    SELECT file_id, contest_id, kind, any_value(header) AS header,
           count(*) FILTER (record_no > 0 AND len(fields) <= len(header)) AS n_loaded,
           count(*) FILTER (len(fields) > len(header)) AS n_rejected,
           row_number() OVER (PARTITION BY contest_id, kind ORDER BY file_id DESC) AS age
    FROM csv_fields JOIN csv_files USING (file_id)
    WHERE kind IN ('observations', 'duels', 'measures', 'indicators', 'changes')
    GROUP BY file_id, contest_id, kind
),
-- Every typed score or size that is a finite decimal number.
decimals AS (
    SELECT typed, try_cast(typed AS DOUBLE) AS number
    FROM (SELECT unnest([score, sample_size]) AS typed FROM observations
          UNION SELECT unnest([score, sample_size]) FROM observation_updates
          UNION SELECT score FROM duels)
    WHERE regexp_full_match(typed, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(typed AS DOUBLE))
),
prepared AS (
    SELECT o.* REPLACE (s.number AS score, n.number AS sample_size),
           sqrt(greatest(coalesce(n.number, 1000), 1)) AS weight,
           coalesce(a.entity_norm, o.entity) AS entity_norm
    FROM observations o
    LEFT JOIN decimals s ON s.typed = o.score
    LEFT JOIN decimals n ON n.typed = o.sample_size
    LEFT JOIN entity_aliases a ON a.label = o.entity
),
race_rows AS (
    SELECT * FROM prepared WHERE scenario IS NOT NULL AND source IS NOT NULL
),
readings AS (
    SELECT * EXCLUDE (entity_norm) REPLACE (entity_norm AS entity)
    FROM race_rows WHERE entity IS NOT NULL
),
averages AS (
    SELECT *, row_number() OVER (PARTITION BY contest_id, scenario
                                 ORDER BY round(score, 9) DESC NULLS LAST, entity) AS position
    FROM (SELECT contest_id, scenario, entity,
                 CASE WHEN count(score) = count(*) THEN sum(score * weight) / sum(weight) END
                     AS score,
                 count(DISTINCT scenario_id) AS n_readings
          FROM readings GROUP BY ALL)
),
peaks AS (
    SELECT contest_id, scenario,
           row_number() OVER (PARTITION BY contest_id, scenario
                              ORDER BY max(score) DESC NULLS LAST, entity) AS position,
           entity, max(score) AS peak
    FROM readings GROUP BY contest_id, scenario, entity
),
latest_rows AS (
    SELECT *, row_number() OVER (PARTITION BY contest_id, scenario
                                 ORDER BY score DESC NULLS LAST, row_id) AS position
    FROM (SELECT * FROM race_rows
          QUALIFY field_end = max(field_end) OVER (PARTITION BY contest_id, scenario))
),
winning_updates AS (
    SELECT * FROM observation_updates WHERE scenario_id IS NOT NULL AND entity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contest_id, scenario_id, entity
                               ORDER BY issued_at DESC, update_id DESC) = 1
),
merged_observations AS (
    SELECT 'base' AS origin, row_id AS origin_id, * EXCLUDE (row_id)
    FROM observations ANTI JOIN winning_updates USING (contest_id, scenario_id, entity)
    UNION ALL
    SELECT 'update', update_id, * EXCLUDE (update_id, issued_at, withdrawn)
    FROM winning_updates WHERE withdrawn IS NOT TRUE
),
duel_rows AS (
    SELECT d.* REPLACE (s.number AS score,
                        CASE WHEN isfinite(undecided_pct) THEN undecided_pct END AS undecided_pct)
    FROM duels d LEFT JOIN decimals s ON s.typed = d.score
),
duel_summaries AS (
    SELECT contest_id, duel, entity AS winner, score, score - lead(score) OVER best AS margin,
           undecided_pct, sample_size,
           max(field_end) OVER (PARTITION BY contest_id, duel) AS latest_date
    FROM duel_rows WHERE duel IS NOT NULL
    WINDOW best AS (PARTITION BY contest_id, duel ORDER BY score DESC NULLS LAST, row_id)
    QUALIFY row_number() OVER best = 1
),
scored_sides AS (
    SELECT d.* REPLACE (coalesce(a.entity_norm, d.entity) AS entity),
           sqrt(greatest(coalesce(sample_size, 1000), 1)) AS weight
    FROM duel_rows d LEFT JOIN entity_aliases a ON a.label = d.entity
    WHERE d.entity IS NOT NULL AND score IS NOT NULL
),
question_sides AS (
    SELECT * FROM (SELECT * FROM scored_sides WHERE duel_id IS NOT NULL
                   QUALIFY row_id = min(row_id) OVER (PARTITION BY contest_id, duel_id, entity))
    QUALIFY count(*) OVER (PARTITION BY contest_id, duel_id) = 2
),
-- Each two-sided question twice, once as seen from each side.
matchups AS (
    SELECT a.*, b.entity AS rival, b.score AS rival_score, b.weight AS rival_weight,
           b.field_end AS rival_field_end
    FROM question_sides a JOIN question_sides b USING (contest_id, duel_id)
    WHERE a.entity <> b.entity
),
measures AS (
    SELECT *, (coalesce(amount_low, amount_high) + coalesce(amount_high, amount_low)) / 2
                  AS midpoint
    FROM (SELECT * REPLACE (
                     CASE WHEN isfinite(amount_announced) THEN amount_announced END
                         AS amount_announced,
                     CASE WHEN isfinite(amount_low) THEN amount_low END AS amount_low,
                     CASE WHEN isfinite(amount_high) THEN amount_high END AS amount_high)
          FROM policy_measures)
),
first_measures AS (
    SELECT * FROM measures WHERE entity IS NOT NULL AND measure IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY contest_id, entity, measure)
),
folded_measures AS (
    SELECT m.* REPLACE (coalesce(a.entity_norm, m.entity) AS entity)
    FROM measures m LEFT JOIN entity_aliases a ON a.label = m.entity
    WHERE m.entity IS NOT NULL AND measure IS NOT NULL
),
indicators AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM macro_indicators
),
view_readings AS (
    SELECT v.setting_id, v.focus_entity, r.*
    FROM view_settings v JOIN readings r USING (contest_id, scenario)
    WHERE v.sources IS NULL OR list_contains(v.sources, r.source)
)
