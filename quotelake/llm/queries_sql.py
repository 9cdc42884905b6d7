"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from quotelake.llm.quality import RULE_BITS, MINIMAL_POLICY, RULES, STANDARD_POLICY

FAILED_BITS = " + ".join(
    f"if({rule.fails_if}, {RULE_BITS[rule.name]}, 0)" for rule in RULES
)

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           length(regexp_replace(body, '[\x00-\x40\x5B-\x60\x7B-\x7F]+', '', 'g')) AS n_letters,
           length(regexp_replace(body, '[^A-Z]+', '', 'g')) AS n_capitals,
           length(regexp_replace(body, '[^!]+', '', 'g')) AS n_exclamations,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed_bits & {MINIMAL_POLICY.mask} <> 0 AS base_failed, failed_bits & {STANDARD_POLICY.mask} = 0 AS kept,
       failed_bits, '{STANDARD_POLICY.version}' AS policy
FROM (SELECT *, CAST({FAILED_BITS} AS BIGINT) AS failed_bits FROM measured)"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS components
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT queries.vec_id AS query_id, candidates.vec_id,
           CAST(list_inner_product(queries.components, candidates.components) AS BIGINT) AS score
    FROM vectors AS queries JOIN vectors AS candidates ON queries.vec_id <> candidates.vec_id
    WHERE queries.vec_id % 100 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10"""
