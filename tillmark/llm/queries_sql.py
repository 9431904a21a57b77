"""DuckDB reference SQL for the corpus queries, using one row per n-gram and all-pairs text comparison."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

BACKOFF_SCORES = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), {_WORD_PATTERN}) AS words FROM documents),
grams AS (
    SELECT doc_id, place, n, array_to_string(words[place - n + 1 : place], ' ') AS gram
    FROM (SELECT doc_id, words, generate_subscripts(words, 1) AS place FROM texts), range(1, 4) AS lengths(n)
    WHERE place >= n
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY gram) - count(*) OVER (PARTITION BY gram, doc_id) AS elsewhere FROM grams
),
by_word AS (
    SELECT doc_id, place,
        max(elsewhere) FILTER (n = 1) AS one,
        max(elsewhere) FILTER (n = 2) AS two,
        max(elsewhere) FILTER (n = 3) AS three
    FROM counted GROUP BY ALL
),
scored AS (
    SELECT *, CASE
        WHEN three > 0 THEN three / lag(two) OVER text
        WHEN two > 0 THEN pow(0.4, least(place, 3) - 2) * two / lag(one) OVER text
        ELSE pow(0.4, least(place, 3) - sign(one)) * greatest(one, 1)
            / greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1)
    END AS score
    FROM by_word WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
    count(*) FILTER (three > 0) AS matched_words, count(*) FILTER (one = 0) AS unseen_words,
    avg(log10(score)) AS mean_log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 1], ' ') AS shingle
    FROM (SELECT doc_id, words, generate_subscripts(words, 1) AS place FROM texts)
    WHERE place < len(words) OR place = 1
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
