-- For documents with unique ids.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), postings AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts WHERE doc_id IS NOT NULL
), windows AS (
    SELECT DISTINCT item_id,
           unnest([words[n:n + 12] FOR n IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM texts WHERE doc_id IS NULL
), slots AS (
    SELECT unnest(phrase) AS word, generate_subscripts(phrase, 1) AS slot, phrase
    FROM (SELECT DISTINCT phrase FROM windows)
), rarest AS (
    SELECT * FROM slots JOIN (SELECT word, count(*) AS n FROM postings GROUP BY word) USING (word)
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY n, slot) = 1
), matches AS (
    SELECT doc_id, phrase, shift, count(*) FILTER (place = shift + slot) = len(phrase) AS exact
    FROM (SELECT doc_id, phrase, place - slot AS shift FROM rarest JOIN postings USING (word))
    JOIN slots USING (phrase) JOIN postings USING (doc_id, word)
    WHERE abs(place - shift - slot) <= 2
    GROUP BY doc_id, phrase, shift HAVING count(DISTINCT slot) = len(phrase)
), figures AS (
    SELECT doc_id, count(DISTINCT shift + slot) FILTER (exact) AS n_hit,
           list(DISTINCT item_id::VARCHAR) FILTER (exact AND item_id IS NOT NULL) AS items,
           count(DISTINCT (phrase, shift)) FILTER (NOT exact) AS n_near
    FROM documents LEFT JOIN matches USING (doc_id)
    LEFT JOIN slots USING (phrase) LEFT JOIN windows USING (phrase)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, n_near
FROM texts JOIN figures USING (doc_id)
