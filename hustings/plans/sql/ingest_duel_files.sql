SELECT file_id, record_no, contest_id, days['published_on'] AS published_on,
       days['field_start'] AS field_start, days['field_end'] AS field_end,
       texts['source'] AS source, texts['sponsor'] AS sponsor, texts['duel_id'] AS duel_id,
       texts['duel'] AS duel, texts['entity'] AS entity, numbers['score'] AS score,
       try_cast(trunc(numbers['sample_size']) AS BIGINT) AS sample_size,
       numbers['undecided_pct'] AS undecided_pct, texts['source_url'] AS source_url
FROM csv_records WHERE kind = 'duels'
