-- For documents with unique ids, from several hosts, of which some pass and some fail.
WITH parts AS (
    SELECT doc_id, source AS host, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols
    FROM (SELECT *, coalesce(text, '') AS whole FROM documents)
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w || ' '
                          || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(content) OVER (PARTITION BY doc_id, content) > 1),
         range(5) steps(step)
    GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 30 * n_words OR 2 * n_dup_lines > len(lines) AS failed,
           host
    FROM parts LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n, avg(failed::INT) AS rate
    FROM judged WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT avg(rate) AS mean,
           (var_samp(rate) / (mean * (1 - mean)) - avg(1 / n)) / (1 - avg(1 / n)) AS correlation,
           greatest(2, 1 / greatest(correlation, 1 / 1001) - 1) AS strength
    FROM hosts
), verdicts AS (
    SELECT host, (rate * n + mean * strength) / (n + strength) AS host_failure_rate
    FROM hosts, prior
)
SELECT judged.* EXCLUDE (failed, host),
       NOT failed AND (host_failure_rate > 0.5) IS NOT TRUE AS kept, failed, host,
       host_failure_rate, (host_failure_rate > 0.5) IS TRUE AS host_blocked
FROM judged LEFT JOIN verdicts USING (host)
