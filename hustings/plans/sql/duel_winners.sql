SELECT contest_id, duel, winner AS entity, score FROM duel_summaries
