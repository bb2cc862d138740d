SELECT row_id, rule, contest_id
FROM (UNPIVOT (SELECT row_id, contest_id,
                      (source || wave_id || scenario_id || scenario || entity) IS NULL
                          AS missing_key,
                      score IS NULL AS bad_score, score NOT BETWEEN 0 AND 100 AS score_range,
                      sample_size IS NULL AS default_size, sample_size < 1 AS small_size,
                      field_end IS NULL AS missing_date,
                      field_start > field_end OR published_on < field_end AS date_order,
                      source_url IS NULL AS missing_url
               FROM prepared)
      ON COLUMNS(* EXCLUDE (row_id, contest_id)) INTO NAME rule VALUE broken)
WHERE broken
