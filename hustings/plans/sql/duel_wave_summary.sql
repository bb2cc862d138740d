SELECT contest_id, duel, duel_id, entity AS winner, score, score - lead(score) OVER best AS margin,
       undecided_pct, sample_size, max(field_end) OVER wave AS latest_date,
       (max(field_end) OVER wave = max(field_end) OVER (PARTITION BY contest_id, duel)) IS TRUE
           AS is_latest
FROM duel_rows WHERE duel IS NOT NULL AND duel_id IS NOT NULL
WINDOW wave AS (PARTITION BY contest_id, duel, duel_id),
       best AS (PARTITION BY contest_id, duel, duel_id ORDER BY score DESC NULLS LAST, row_id)
QUALIFY row_number() OVER best = 1
