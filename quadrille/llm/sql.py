"""Brute-force DuckDB reference queries that define the expected results of the jobs expressible in SQL."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACE_SEPARATED_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS width FROM benchmark
), windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
), runs AS (
    SELECT doc, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM docs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS item_ids
    FROM (SELECT doc, item_id, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT queries.vec_id AS query_id, vectors.vec_id, list_dot_product(queries.vector, vectors.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) queries JOIN vectors ON queries.vec_id <> vectors.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0
    ]) AS shingles
    FROM (SELECT doc_id, {_SPACE_SEPARATED_WORDS} AS words FROM documents)
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
