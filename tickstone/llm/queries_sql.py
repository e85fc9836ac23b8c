"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

EXACT_COPIES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id = min(doc_id) OVER equal_texts AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW equal_texts AS (PARTITION BY content)
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
prefixes AS (
    SELECT '' AS prefix
    UNION ALL SELECT prefix || letter FROM prefixes, letters WHERE NOT contains(prefix, letter)),
steps AS (
    SELECT prefix AS filter_order, strpos(prefix, letter)::INTEGER AS step, letter,
           string_split(prefix, '')[:step - 1] AS earlier
    FROM prefixes, letters WHERE length(prefix) = 5),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part, list_distinct([
        if(len(words) < 100, 'A', NULL),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(content, '[A-Z]')) > 10 * length(content), 'C', NULL),
        if(regexp_matches(content, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', NULL)]) AS failed
    FROM texts),
applied AS (
    SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS gone
    FROM judged LEFT JOIN labels USING (doc_id), steps),
counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (failed = [letter]) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost
    FROM applied GROUP BY part, filter_order, step, letter)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""
