SELECT row_id, o.score AS score_text, p.score, o.sample_size AS sample_size_text, p.sample_size
FROM observations o JOIN prepared p USING (row_id)
