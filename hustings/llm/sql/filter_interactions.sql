WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
  FROM documents
), verdicts AS (
  SELECT doc_id, part,
         if(len(words) < 200, 'A', '')
         || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
         || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', '')
         || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
         || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS fails
  FROM texts
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
), fates AS (
  SELECT *, filter_order[step] AS letter,
         coalesce(list_filter([1, 2, 3, 4, 5], lambda n: contains(fails, filter_order[n]))[1], 6) AS removed_at
  FROM verdicts LEFT JOIN labels USING (doc_id), steps
)
SELECT part, filter_order, step,
       count(*) FILTER (removed_at > step) AS kept,
       count(*) FILTER (removed_at = step) AS removed,
       count(*) FILTER (removed_at < step AND contains(fails, letter)) AS redundant,
       count(*) FILTER (fails = letter) AS unique_fails,
       count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
       count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
