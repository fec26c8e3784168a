"""What the word similarity jobs return, stated as plain DuckDB SQL. The tests compare the two."""

from quadrille.functions.sql import TOKEN_PATTERN, WORD_PATTERN

DELIVERED_NGRAMS = """
delivered AS (
    SELECT split_part(line, chr(9), 1) AS ngram, split_part(line, chr(9), 2)::BIGINT AS ngram_count
    FROM ngram_lines
    WHERE regexp_full_match(split_part(line, chr(9), 2), '[0-9]{1,12}')
)"""


def _build_word_ctes(table: str, prefix: str = "") -> str:
    return f"""
{prefix}phrases AS (SELECT regexp_extract_all(lower(ngram), {TOKEN_PATTERN}) AS words, ngram_count FROM {table}),
{prefix}occurrences AS (SELECT unnest(words) AS word, words, ngram_count FROM {prefix}phrases),
{prefix}totals AS (SELECT word, sum(ngram_count)::BIGINT AS total FROM {prefix}occurrences GROUP BY word),
{prefix}pairs AS (
    SELECT DISTINCT word, other FROM (SELECT word, unnest(words) AS other FROM {prefix}occurrences)
)"""


_CORPUS_WORDS = _build_word_ctes("ngrams")

_POST_WORDS = f"""
texts AS (SELECT post_id, regexp_extract_all(lower(coalesce(body, '')), {WORD_PATTERN}) AS words FROM posts),
places AS (SELECT post_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
totals AS (SELECT word, count(*) AS total FROM places GROUP BY word),
nearby AS (SELECT post_id, word, place + unnest([-2, -1, 1, 2]) AS place FROM places),
pairs AS (SELECT DISTINCT a.word, b.word AS other FROM nearby a JOIN places b USING (post_id, place))"""

_NEIGHBORS = (
    "neighbors AS (SELECT word, count(*) - 1 AS neighbors FROM pairs GROUP BY word)"
)

_STRIPES = """
vocabulary AS (
    SELECT row_number() OVER (ORDER BY total DESC, word)::INT AS rank, word, total
    FROM totals WHERE word NOT IN (SELECT word FROM stop_words)
    ORDER BY rank LIMIT 10000
),
basis AS (SELECT word FROM vocabulary ORDER BY rank DESC LIMIT 1000),
ones AS (
    SELECT word AS term, other AS word FROM pairs
    WHERE pairs.word <> other
      AND pairs.word IN (SELECT word FROM vocabulary) AND other IN (SELECT word FROM basis)
),
stripes AS (SELECT term, list(word ORDER BY word) AS stripe, count(*) AS stripe_size FROM ones GROUP BY term),
postings AS (SELECT term, word, stripe_size FROM ones JOIN stripes USING (term))"""

_FOUR_SCORES = """
    shared_words / sqrt(size_a * size_b) AS cosine,
    shared_words / (size_a + size_b - shared_words) AS jaccard,
    shared_words / least(size_a, size_b) AS overlap,
    2 * shared_words / (size_a + size_b) AS dice"""

_SCORES = f"""{_STRIPES},
common AS (
    SELECT a.term AS term_a, b.term AS term_b, a.stripe_size AS size_a, b.stripe_size AS size_b,
           count(*) AS shared_words
    FROM postings a JOIN postings b ON a.word = b.word AND a.term < b.term
    GROUP BY ALL
),
scores AS (SELECT *, {_FOUR_SCORES} FROM common)"""

_DOCUMENTS = """
documents AS (
    SELECT split_part(line, chr(9), 1) AS doc, substr(line, strpos(line, chr(9)) + 1) AS text
    FROM doc_lines WHERE contains(line, chr(9))
)"""

_DOCUMENT_SCORES = f"""
sized AS (SELECT doc, word, count(*) OVER (PARTITION BY doc) AS size FROM doc_words),
common AS (
    SELECT a.doc AS doc_a, b.doc AS doc_b, a.size AS size_a, b.size AS size_b, count(*) AS shared_words
    FROM sized a JOIN sized b ON a.word = b.word AND a.doc < b.doc
    GROUP BY ALL
),
scores AS (SELECT *, {_FOUR_SCORES} FROM common)"""

NGRAM_FILE_INGEST = """
WITH split AS (SELECT file_name, line, string_split(line, chr(9)) AS fields FROM ngram_lines),
numbered AS (
    SELECT *, [CASE WHEN regexp_full_match(f, '[0-9]{1,12}') THEN f::BIGINT END FOR f IN fields] AS numbers
    FROM split
),
judged AS (
    SELECT *, CASE WHEN len(fields) < 2 THEN 'too_few_fields'
                   WHEN numbers[2] IS NULL THEN 'bad_count' ELSE 'ok' END AS status
    FROM numbered
)
SELECT file_name, line, status,
       CASE WHEN status = 'ok' THEN fields[1] END AS ngram,
       CASE WHEN status = 'ok' THEN numbers[2] END AS ngram_count,
       CASE WHEN status = 'ok' THEN numbers[3] END AS pages_count,
       CASE WHEN status = 'ok' THEN numbers[4] END AS books_count
FROM judged
"""

NGRAM_WORD_SUMMARY = f"""
WITH {_CORPUS_WORDS},
ranked AS (
    SELECT 'top' AS side, row_number() OVER (ORDER BY total DESC, word)::INT AS rank, * FROM totals
    UNION ALL
    SELECT 'bottom', row_number() OVER (ORDER BY total, word)::INT, * FROM totals
)
SELECT *, (SELECT count(*) FROM totals) AS vocabulary_size FROM ranked WHERE rank <= 10
"""

CONTENT_WORD_TOTALS = (
    f"WITH {_CORPUS_WORDS} SELECT * FROM totals ANTI JOIN stop_words USING (word)"
)

NEIGHBOR_COUNTS = f"WITH {_CORPUS_WORDS}, {_NEIGHBORS} SELECT * FROM neighbors"

NGRAM_NEIGHBOR_SUMMARY = f"""
WITH {_CORPUS_WORDS}, {_NEIGHBORS},
ranked AS (
    SELECT 'top' AS side, row_number() OVER (ORDER BY neighbors DESC, word)::INT AS rank, * FROM neighbors
    UNION ALL
    SELECT 'bottom', row_number() OVER (ORDER BY neighbors, word)::INT, * FROM neighbors
)
SELECT * FROM ranked WHERE rank <= 10
"""

RANKING_OVERLAP = f"""
WITH {_CORPUS_WORDS}, {_NEIGHBORS},
sides(side, direction) AS (VALUES ('top', -1), ('bottom', 1)),
ranked AS (
    SELECT side, word,
           row_number() OVER (PARTITION BY side ORDER BY direction * neighbors, word) AS by_neighbors,
           row_number() OVER (PARTITION BY side ORDER BY direction * total, word) AS by_total
    FROM sides LEFT JOIN (SELECT * FROM neighbors JOIN totals USING (word)) ON true
),
counted AS (
    SELECT side, count(word) AS list_size, count(word) FILTER (by_total <= 1000) AS shared_words
    FROM ranked WHERE by_neighbors <= 1000 GROUP BY side
)
SELECT *, 100 * shared_words / nullif(list_size, 0) AS percent_overlap FROM counted
"""

NEIGHBOR_COUNT_HISTOGRAM = f"""
WITH {_CORPUS_WORDS}, {_NEIGHBORS},
binned AS (SELECT neighbors FROM neighbors WHERE neighbors < 6000),
span AS (SELECT min(neighbors) AS lo, max(neighbors) AS hi FROM binned HAVING count(*) > 0),
filled AS (
    SELECT CASE WHEN hi = lo THEN 0 ELSE least(50 * (neighbors - lo) // (hi - lo), 49) END AS bin,
           count(*) AS n_words
    FROM binned, span GROUP BY ALL
)
SELECT bin::INT AS bin, lo + bin * (hi - lo) / 50 AS lower_edge, lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
       coalesce(n_words, 0) AS n_words, (SELECT count(*) FROM neighbors WHERE neighbors > 6000) AS n_above
FROM (SELECT *, unnest(range(50)) AS bin FROM span) LEFT JOIN filled USING (bin)
"""

VOCABULARY_AND_BASIS = f"""
WITH {_CORPUS_WORDS}, {_STRIPES}
SELECT *, word IN (SELECT word FROM basis) AS in_basis FROM vocabulary
"""

COOCCURRENCE_STRIPES = f"WITH {_CORPUS_WORDS}, {_STRIPES} SELECT * FROM stripes"

NGRAM_FILE_ANALYSIS = f"""
WITH {DELIVERED_NGRAMS}, {_build_word_ctes("delivered")}, {_NEIGHBORS}, {_STRIPES}
SELECT word, total, neighbors.neighbors,
       row_number() OVER (ORDER BY total DESC, word) AS total_rank,
       row_number() OVER (ORDER BY neighbors.neighbors DESC, word) AS neighbor_rank,
       word IN (SELECT word FROM vocabulary) AS in_vocabulary, word IN (SELECT word FROM basis) AS in_basis,
       CASE WHEN word IN (SELECT word FROM vocabulary) THEN coalesce(stripes.stripe_size, 0) END AS stripe_size
FROM totals JOIN neighbors USING (word) LEFT JOIN stripes ON term = word
"""

COOCCURRENCE_MATRIX = f"""
WITH {_CORPUS_WORDS}, {_STRIPES},
places AS (SELECT word, (row_number() OVER (ORDER BY rank) - 1)::INT AS place FROM vocabulary JOIN basis USING (word)),
filled AS (SELECT term, list(place ORDER BY place) AS places FROM ones JOIN places USING (word) GROUP BY term)
SELECT rank - 1 AS "row", word AS term, coalesce(places, []) AS "columns"
FROM vocabulary LEFT JOIN filled ON filled.term = word
"""

STRIPE_TEXT_ROUNDTRIP = rf"""
WITH {_CORPUS_WORDS}, {_STRIPES},
marked AS (
    SELECT word, CASE WHEN contains(word, '''') AND NOT contains(word, '"') THEN '"' ELSE '''' END AS mark
    FROM vocabulary
),
literals AS (
    SELECT word, mark || replace(replace(word, '\', '\\'), mark, '\' || mark) || mark AS literal FROM marked
)
SELECT term,
       '(' || head.literal || ', {{' || string_agg(item.literal, ', ' ORDER BY ones.word) || '}})' AS line,
       list(ones.word ORDER BY ones.word) AS stripe
FROM ones JOIN literals head ON head.word = term JOIN literals item ON item.word = ones.word
GROUP BY term, head.literal
"""

STRIPE_INVERTED_INDEX = f"""
WITH {_CORPUS_WORDS}, {_STRIPES}
SELECT word AS basis_word, list(term ORDER BY term) AS terms,
       list(stripe_size ORDER BY term) AS stripe_sizes, count(*) AS n_terms
FROM postings GROUP BY word
"""

SIMILARITY_WORKLOAD_SIZE = f"""
WITH {_CORPUS_WORDS}, {_STRIPES},
lists AS (SELECT count(*) AS length FROM ones GROUP BY word)
SELECT (SELECT count(*) FROM totals) AS n_words,
       (SELECT count(*) * (count(*) - 1) // 2 FROM totals) AS word_pairs,
       (SELECT count(*) FROM stripes) AS n_stripes,
       entries AS matrix_entries, filled AS matrix_ones, entries - filled AS matrix_zeros,
       (SELECT coalesce(max(length), 0) FROM lists) AS longest_list,
       (SELECT coalesce(sum(length * (length - 1) // 2), 0)::BIGINT FROM lists) AS emitted_pairs
FROM (
    SELECT (SELECT count(*) FROM vocabulary) * (SELECT count(*) FROM basis) AS entries,
           (SELECT count(*) FROM ones) AS filled
)
"""

BASIS_ALL_PAIRS_COSINE = f"""
WITH {_CORPUS_WORDS}, {_STRIPES},
cells AS (SELECT *, count(*) OVER (PARTITION BY word) AS column_size FROM ones),
common AS (
    SELECT a.word AS word_a, b.word AS word_b, count(*) AS shared_terms,
           count(*) / sqrt(any_value(a.column_size * b.column_size)) AS cosine
    FROM cells a JOIN cells b ON a.term = b.term AND a.word < b.word GROUP BY 1, 2
)
SELECT word_a, word_b, coalesce(shared_terms, 0) AS shared_terms, coalesce(cosine, 0) AS cosine
FROM (SELECT a.word AS word_a, b.word AS word_b FROM basis a JOIN basis b ON a.word < b.word)
LEFT JOIN common USING (word_a, word_b)
"""

TERM_SIMILARITY_SCORES = f"WITH {_CORPUS_WORDS}, {_SCORES} SELECT * FROM scores"

NEAREST_TERMS = f"""
WITH {_CORPUS_WORDS}, {_SCORES},
directed AS (
    SELECT term_a AS term, term_b AS candidate, shared_words, cosine FROM scores
    UNION ALL
    SELECT term_b, term_a, shared_words, cosine FROM scores
)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY round(cosine, 9) DESC, candidate)::INT AS rank,
       candidate, shared_words, cosine
FROM directed QUALIFY rank <= 5
"""

SYNONYM_DETECTION = f"""
WITH {DELIVERED_NGRAMS}, {_build_word_ctes("delivered")}, {_SCORES},
sides(side, direction) AS (VALUES ('most', -1), ('least', 1))
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY direction * round(cosine, 9), term_a, term_b)::INT AS rank,
       term_a, term_b, cosine, jaccard, overlap, dice
FROM scores, sides QUALIFY rank <= 20
"""

TEXT_TO_FIVEGRAMS = f"""
WITH {_POST_WORDS},
grams AS (
    SELECT post_id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS ngram
    FROM texts
)
SELECT ngram, count(*) AS ngram_count, count(DISTINCT post_id) AS post_count FROM grams GROUP BY ngram
"""

WINDOW_STRIPES_FROM_TEXT = f"""
WITH {_POST_WORDS}
SELECT word AS term, list(other ORDER BY other) AS stripe, count(*) AS stripe_size
FROM pairs
WHERE word <> other AND word NOT IN (SELECT word FROM stop_words) AND other NOT IN (SELECT word FROM stop_words)
GROUP BY word
"""

SYNONYMS_FROM_RAW_TEXT = f"""
WITH {_POST_WORDS}, {_SCORES}
SELECT row_number() OVER (ORDER BY round(cosine, 9) DESC, term_a, term_b)::INT AS rank,
       term_a, term_b, cosine, jaccard, overlap, dice
FROM scores QUALIFY rank <= 20
"""

SHORT_TEXT_TERM_COSINES = f"""
WITH {_DOCUMENTS},
texts AS (SELECT DISTINCT doc, text, regexp_extract_all(lower(text), {WORD_PATTERN}) AS words FROM documents),
places AS (
    SELECT * FROM (SELECT doc, text, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WHERE word NOT IN (SELECT word FROM stop_words)
),
nearby AS (SELECT doc, text, word, place + unnest([-2, -1, 1, 2]) AS place FROM places),
ones AS (
    SELECT DISTINCT doc, a.word AS term, b.word FROM nearby a JOIN places b USING (doc, text, place)
    WHERE a.word <> b.word
),
terms AS (
    SELECT doc, term, count(word) AS size
    FROM (SELECT DISTINCT doc, word AS term FROM places) LEFT JOIN ones USING (doc, term) GROUP BY ALL
),
common AS (
    SELECT doc, a.term AS term_a, b.term AS term_b, count(*) AS shared
    FROM ones a JOIN ones b USING (doc, word) GROUP BY ALL
),
grid AS (
    SELECT doc, a.term AS term_a, b.term AS term_b, a.size AS size_a, b.size AS size_b
    FROM terms a JOIN terms b USING (doc) WHERE a.term < b.term
)
SELECT grid.*, coalesce(shared, 0) AS shared_words, coalesce(shared / sqrt(size_a * size_b), 0) AS cosine
FROM grid LEFT JOIN common USING (doc, term_a, term_b)
"""

DOCUMENT_JACCARD_TOP_PAIRS = f"""
WITH {_DOCUMENTS},
doc_words AS (
    SELECT DISTINCT * FROM (SELECT doc, unnest(string_split(text, ' ')) AS word FROM documents)
    WHERE word <> ''
), {_DOCUMENT_SCORES}
SELECT row_number() OVER (ORDER BY jaccard DESC, doc_a, doc_b)::INT AS rank, doc_a, doc_b, shared_words, jaccard
FROM scores QUALIFY rank <= 10
"""

SIMILAR_DOCUMENT_PAIRS = f"""
WITH {_DOCUMENTS},
doc_words AS (
    SELECT DISTINCT * FROM (SELECT doc, unnest(regexp_extract_all(lower(text), {TOKEN_PATTERN})) AS word FROM documents)
    WHERE word NOT IN (SELECT word FROM stop_words)
), {_DOCUMENT_SCORES}
SELECT doc_a, doc_b, shared_words, cosine, jaccard, overlap, dice
FROM scores WHERE 4 * shared_words * shared_words >= size_a * size_b
"""

WORD_COUNT_MERGE = f"""
WITH {_CORPUS_WORDS}, {DELIVERED_NGRAMS}, {_build_word_ctes("delivered", "new_")}
SELECT word, coalesce(stored.total, 0) AS old_total, coalesce(fresh.total, 0) AS added,
       coalesce(stored.total, 0) + coalesce(fresh.total, 0) AS total,
       CASE WHEN stored.total IS NULL THEN 'inserted'
            WHEN fresh.total IS NULL THEN 'unchanged' ELSE 'updated' END AS status
FROM totals AS stored FULL JOIN new_totals AS fresh USING (word)
"""

STRIPE_MERGE = f"""
WITH {_CORPUS_WORDS}, {_STRIPES}, {DELIVERED_NGRAMS}, {_build_word_ctes("delivered", "new_")},
added AS (
    SELECT word AS term, other FROM new_pairs
    WHERE word <> other AND word IN (SELECT word FROM vocabulary) AND other IN (SELECT word FROM basis)
    EXCEPT SELECT * FROM ones
)
SELECT term, list(word ORDER BY word) AS stripe, count(*) FILTER (is_new) AS added_words
FROM (SELECT *, false AS is_new FROM ones UNION ALL SELECT *, true FROM added)
GROUP BY term
"""
