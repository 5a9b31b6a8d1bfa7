"""Reference queries for testing the corpus jobs that can be expressed in plain DuckDB SQL."""

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 3], ' ') FOR i IN generate_series(1, greatest(len(words) - 3, sign(len(words))))
    ]) AS shingles FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""

QUALITY_RULES_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS full_lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM worded
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, md5(text) AS digest, line, lower(regexp_replace(line, '[^\pL\pN]+', '', 'g')) AS normal
    FROM documents, unnest(string_split(text, chr(10))) AS split(line)
), hosts AS (
    SELECT source, count(DISTINCT text) AS size FROM documents GROUP BY source
), frequent AS (
    SELECT lines.source, normal, count(DISTINCT digest) AS n_texts, n_texts > 0.01 * size AS over_share
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
    WHERE normal != '' GROUP BY lines.source, normal, size HAVING n_texts > greatest(4, least(0.01 * size, 100))
), held AS (
    SELECT lines.*, n_texts, over_share, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS width
    FROM lines JOIN frequent ON lines.source IS NOT DISTINCT FROM frequent.source AND lines.normal = frequent.normal
), lost AS (
    SELECT doc_id FROM held JOIN (SELECT doc_id, len(words) AS total FROM worded) USING (doc_id)
    LEFT JOIN repeats USING (doc_id) WHERE total >= 50 AND 2 * coalesce(n, 0) <= total
    GROUP BY doc_id, total HAVING 2 * sum(width) > total AND 2 * sum(width * over_share::INT) <= total
), spared AS (
    SELECT source, min(digest) AS digest FROM held JOIN lost USING (doc_id) WHERE NOT over_share
    GROUP BY source, normal, n_texts HAVING n_texts - count(DISTINCT held.digest) <= 100
), removed AS (
    SELECT doc_id, count(*) AS n_lines, sum(width)::BIGINT AS n FROM held
    WHERE over_share OR NOT EXISTS (
        FROM spared WHERE spared.source IS NOT DISTINCT FROM held.source AND spared.digest = held.digest
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(full_lines) - len(list_distinct(full_lines)) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(removed.n, 0) <= n_words AS kept,
    coalesce(removed.n_lines, 0) AS n_removed_lines, coalesce(removed.n, 0) AS n_removed_words
FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN removed USING (doc_id)
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
