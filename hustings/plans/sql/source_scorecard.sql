SELECT source, count(*) AS n_rows, count(DISTINCT contest_id) AS n_contests,
       count(DISTINCT (contest_id, wave_id)) FILTER (wave_id IS NOT NULL) AS n_waves,
       100 * count(*) FILTER (score IS NULL) / count(*) AS bad_score_pct,
       100 * count(*) FILTER (sample_size IS NULL) / count(*) AS missing_size_pct,
       median(sample_size) AS median_size, median(published_on - field_end) AS median_lag_days
FROM prepared WHERE source IS NOT NULL GROUP BY ALL
