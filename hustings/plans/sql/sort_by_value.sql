SELECT row_id, contest_id, duel, entity, score FROM duel_rows ORDER BY score DESC NULLS LAST, row_id
