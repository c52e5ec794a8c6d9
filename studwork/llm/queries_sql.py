"""Brute-force DuckDB equivalents of the queries that can be expressed exactly in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 10
"""

# Assumes that the source column holds plain host names.
QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT
        doc_id,
        nullif(lower(source), '') AS host,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
        range(3) r(step)
    GROUP BY doc_id
),
judged AS (
    SELECT
        doc_id,
        host,
        len(words) AS n_words,
        length(coalesce(array_to_string(words, ''), '')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        concat_ws(
            ',',
            CASE WHEN n_words < 50 THEN 'too_short' END,
            CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_words' END,
            CASE WHEN 2 * n_dup_lines > len(lines) THEN 'repeated_lines' END,
            CASE WHEN 5 * n_symbols > n_words THEN 'symbols' END,
            CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 12 * n_words THEN 'word_length' END
        ) AS failed_rules
    FROM texts LEFT JOIN repeats USING (doc_id)
),
hosts AS (
    SELECT host, count(*) AS n, avg((failed_rules != '')::INTEGER) AS rate
    FROM judged WHERE host IS NOT NULL GROUP BY host
),
prior AS (
    SELECT
        avg(rate) AS mean,
        (nullif(var_samp(rate), 0) / (mean * (1 - mean)) - avg(1 / n)) / nullif(1 - avg(1 / n), 0)
            AS correlation,
        if(correlation > 1 / 1001, greatest(2, 1 / correlation - 1), 1000) AS weight
    FROM hosts
),
verdicts AS (
    SELECT
        host,
        (n * rate + weight * mean) / (n + weight) AS shrunk,
        sqrt(shrunk * (1 - shrunk) / (n + weight + 1)) AS deviation,
        shrunk - 2 * deviation > greatest(0.5, mean) AS rejected
    FROM hosts, prior
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    failed_rules = '' AND rejected IS NOT TRUE AS kept,
    failed_rules,
    host,
    shrunk AS host_failure_rate,
    rejected IS TRUE AS host_rejected
FROM judged LEFT JOIN verdicts USING (host)
"""
