SELECT * FROM duel_summaries
