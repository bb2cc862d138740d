WITH sampled AS (
    SELECT *, greatest(coalesce(sample_size, 1000), 1) AS n
    FROM readings WHERE score BETWEEN 0 AND 100
), compared AS (
    SELECT r.row_id, contest_id, r.wave_id, r.score, r.n, sum(peer.n) AS m,
           sum(peer.n * peer.score) / sum(peer.n) AS p
    FROM sampled r JOIN sampled peer USING (contest_id, scenario, entity)
    WHERE r.wave_id <> peer.wave_id AND abs(r.field_end - peer.field_end) <= 14
    GROUP BY ALL HAVING max(peer.score) > 0 AND min(peer.score) < 100
)
SELECT *, row_number() OVER (PARTITION BY contest_id ORDER BY misfit DESC, wave_id) AS position
FROM (SELECT contest_id, wave_id, count(*) AS n_compared,
             round(sqrt(avg((score - p) ** 2 / (p * (100 - p) * (1 / n + 1 / m)))), 9) AS misfit
      FROM compared GROUP BY ALL)
