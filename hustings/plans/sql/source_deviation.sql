SELECT contest_id, entity, source, round(sum(gap * weight) / sum(weight), 9) AS deviation,
       count(*) AS n_compared
FROM (SELECT r.row_id, contest_id, entity, r.source, r.weight,
             any_value(r.score) - sum(peer.score * peer.weight) / sum(peer.weight) AS gap
      FROM readings r JOIN readings peer USING (contest_id, scenario, entity)
      WHERE r.source <> peer.source AND abs(r.field_end - peer.field_end) <= 14
        AND r.score IS NOT NULL AND peer.score IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
