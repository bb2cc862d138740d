SELECT row_id, contest_id, entity, measure, budget_direction, midpoint, balance_year, balance,
       100 * midpoint / nullif(abs(balance), 0) AS share_pct
FROM measures
LEFT JOIN (SELECT contest_id, try_cast(right(indicator, 4) AS BIGINT) AS balance_year,
                  value AS balance
           FROM indicators
           WHERE unit = 'bn' AND value IS NOT NULL
             AND regexp_full_match(indicator, 'Budget balance \d{4}')
           QUALIFY row_number() OVER (PARTITION BY contest_id
                                      ORDER BY balance_year DESC, row_id DESC) = 1)
    USING (contest_id)
WHERE midpoint IS NOT NULL
