SELECT contest_id, scenario, count(DISTINCT source) AS n_sources, count(DISTINCT wave_id) AS n_waves
FROM race_rows GROUP BY ALL
