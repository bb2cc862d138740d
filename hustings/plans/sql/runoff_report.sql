SELECT *, printf('%.0f %%', score) AS score_label FROM duel_summaries
