SELECT contest_id, link AS source_url,
       count(*) FILTER (kind = 1) AS n_observations, count(*) FILTER (kind = 2) AS n_duels,
       count(*) FILTER (kind = 3) AS n_measures, count(*) FILTER (kind = 4) AS n_indicators,
       min(published_on) AS first_published, max(published_on) AS last_published,
       CASE WHEN link IS NOT NULL THEN count(*) OVER (PARTITION BY link) END AS n_contests
FROM (SELECT *, nullif(trim(source_url, ' '), '') AS link
      FROM (SELECT 1 AS kind, contest_id, source_url, published_on FROM observations
            UNION ALL SELECT 2, contest_id, source_url, published_on FROM duels
            UNION ALL SELECT 3, contest_id, source_url, NULL FROM policy_measures
            UNION ALL SELECT 4, contest_id, source_url, NULL FROM macro_indicators))
GROUP BY contest_id, link
