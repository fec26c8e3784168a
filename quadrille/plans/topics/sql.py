"""DuckDB reference queries for the topic jobs. Tests compare their results with the job output."""

from quadrille.functions.sql import WHITESPACE_CHARS, TERM_PATTERN

_COUNTS = f"""
texts AS (SELECT post_id, subset, topic, regexp_extract_all(lower(coalesce(body, '')), {TERM_PATTERN}) AS terms FROM posts),
counts AS (
    SELECT *, count(*) AS occurrences FROM (SELECT post_id, subset, topic, unnest(terms) AS term FROM texts)
    GROUP BY ALL
),
vocabulary AS (
    SELECT term, count(*) AS n_posts, sum(occurrences)::BIGINT AS total
    FROM counts WHERE subset = 'train' GROUP BY term
),
known AS (SELECT * FROM counts JOIN vocabulary USING (term))"""

_GRAMS = f"""
squeezed AS (
    SELECT post_id, regexp_extract_all(regexp_replace(lower(body), '[{WHITESPACE_CHARS}]{{2,}}', ' ', 'g'), '(?s).') AS chars
    FROM posts WHERE subset = 'train'
),
places AS (SELECT post_id, unnest(chars) AS a, unnest(chars[2:]) AS b, unnest(chars[3:]) AS c FROM squeezed),
grams AS (FROM (SELECT post_id, unnest([a || b, a || b || c]) AS gram FROM places) WHERE gram IS NOT NULL)"""

_NEIGHBORS = f"""{_COUNTS},
norms AS (
    SELECT posts.post_id, posts.subset, posts.topic, coalesce(sum(occurrences * occurrences), 0) AS norm
    FROM posts LEFT JOIN known USING (post_id) GROUP BY ALL
),
products AS (
    SELECT q.post_id, t.post_id AS neighbor_id, sum(q.occurrences * t.occurrences) AS product
    FROM known q JOIN known t USING (term) WHERE q.subset = 'dev' AND t.subset = 'train' GROUP BY ALL
),
distances AS (
    SELECT q.post_id, q.topic, t.post_id AS neighbor_id, t.topic AS neighbor_topic,
           (q.norm + t.norm - 2 * coalesce(product, 0))::BIGINT AS squared_distance
    FROM norms q JOIN norms t ON q.subset = 'dev' AND t.subset = 'train'
    LEFT JOIN products p ON p.post_id = q.post_id AND p.neighbor_id = t.post_id
),
neighbors AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY squared_distance, neighbor_id)::INT AS rank
    FROM distances QUALIFY rank <= 7
)"""

NAIVE_BAYES_PREDICTIONS = f"""{_COUNTS},
swept AS (SELECT unnest([0.0001, 0.001, 0.01, 0.1, 1, 2, 10])::DOUBLE AS parameter),
candidates AS (
    SELECT topic AS candidate, count(*) / sum(count(*)) OVER () AS share, sum(len(terms)) AS topic_total
    FROM texts WHERE subset = 'train' GROUP BY topic
),
seen AS (SELECT topic AS candidate, term, sum(occurrences) AS times FROM counts WHERE subset = 'train' GROUP BY ALL),
scores AS (
    SELECT post_id, posts.subset, posts.topic, parameter, candidate,
           ln(any_value(share)) + coalesce(sum(occurrences * ln(
               (coalesce(times, 0) + parameter) / (topic_total + parameter * (SELECT count(*) FROM vocabulary))
           )), 0) AS score
    FROM posts CROSS JOIN swept CROSS JOIN candidates
    LEFT JOIN known USING (post_id) LEFT JOIN seen USING (candidate, term)
    WHERE posts.subset <> 'train' GROUP BY 1, 2, 3, 4, 5
),
predictions AS (
    SELECT post_id, subset, topic, parameter, min(candidate) AS predicted_topic, max(score) AS log_score
    FROM (FROM scores QUALIFY score >= max(score) OVER (PARTITION BY post_id, parameter) - 1e-9)
    GROUP BY ALL
)"""

_SWEEP_SCORES = """
tallied AS (
    SELECT *, count(*) OVER (PARTITION BY parameter, topic) AS support,
           count(*) OVER (PARTITION BY parameter, predicted_topic) AS predicted
    FROM judged
),
sweep AS (
    SELECT parameter, count(topic) AS dev_posts, count(*) FILTER (topic = predicted_topic) AS correct,
           avg((topic = predicted_topic)::INT * 2 * support / (support + predicted)) AS weighted_f1
    FROM swept LEFT JOIN tallied USING (parameter) GROUP BY parameter
)"""

POST_CORPUS_LOAD = r"""
WITH messages AS (
    SELECT DISTINCT *, ' ' || chr(9) || chr(13) || chr(10) AS blanks, strpos(message, chr(10) || chr(10)) AS gap,
           list_position(['alt.atheism', 'comp.graphics', 'sci.space', 'talk.religion.misc'], newsgroup) AS place
    FROM raw_posts WHERE subset IN ('train', 'test') AND place > 0
),
split AS (
    SELECT *, string_split(trim(IF(gap > 0, substr(message, gap + 2), ''), blanks), chr(10)) AS lines FROM messages
),
ruled AS (
    SELECT *, list_max([n FOR n IN range(2, len(lines) + 1) IF trim(trim(lines[n], blanks), '-') = '']) AS rule
    FROM split
)
SELECT message_id,
       IF(subset = 'test' AND 2 * row_number() OVER by_id <= count(*) OVER (PARTITION BY subset), 'dev', subset)
           AS subset,
       newsgroup AS topic, place - 1 AS label,
       coalesce(array_to_string([
           line FOR line IN lines[:coalesce(rule - 1, len(lines))]
           IF NOT regexp_matches(line, 'writes in|writes:|wrote:|says:|said:|^In article|^Quoted from|^\||^>')
       ], chr(10)), '') AS body
FROM ruled WINDOW by_id AS (PARTITION BY subset ORDER BY message_id)
"""

VOCABULARY_REPORT = f"""
WITH {_COUNTS}, {_GRAMS}
SELECT (SELECT count(*) FROM posts WHERE subset = 'train') AS train_posts,
       count(*) AS vocabulary_size, min(term) AS first_term, max(term) AS last_term,
       (SELECT avg(len(list_distinct(terms))) FROM texts WHERE subset = 'train') AS avg_nonzero,
       avg(n_posts) / (SELECT count(*) FROM posts WHERE subset = 'train') AS nonzero_fraction,
       (SELECT avg(len(list_intersect(terms, ['atheism', 'graphics', 'space', 'religion'])))
        FROM texts WHERE subset = 'train') AS fixed_avg_nonzero,
       count(*) FILTER (n_posts >= 10) AS pruned_size,
       (SELECT count(DISTINCT gram) FROM grams) AS char_gram_size,
       (SELECT avg((term NOT IN (SELECT term FROM vocabulary))::INT)
        FROM (SELECT DISTINCT term FROM counts WHERE subset = 'dev')) AS dev_missing_fraction
FROM vocabulary
"""

BAG_OF_WORDS = f"""
WITH {_COUNTS} SELECT post_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, occurrences FROM known
"""

PRUNED_VOCABULARY = f"""
WITH {_COUNTS}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, n_posts, total AS occurrences
FROM vocabulary WHERE n_posts >= 10
"""

CHAR_NGRAM_VOCABULARY = f"""
WITH {_GRAMS} SELECT gram, count(*) AS occurrences, count(DISTINCT post_id) AS n_posts FROM grams GROUP BY gram
"""

WORD_BIGRAM_COUNTS = f"""
WITH {_COUNTS}
SELECT topic, a || ' ' || b AS bigram, count(*) AS occurrences, count(DISTINCT post_id) AS n_posts
FROM (SELECT post_id, topic, unnest(terms) AS a, unnest(terms[2:]) AS b FROM texts WHERE subset = 'train')
WHERE b IS NOT NULL GROUP BY ALL
"""

NORMALIZED_POST_TEXT = r"""
WITH masked AS (SELECT post_id, regexp_replace(lower(coalesce(body, '')), '\p{Nd}', 'n', 'g') AS text FROM posts)
SELECT post_id, coalesce(array_to_string([' ' || left(word, 4) FOR word IN words], ''), '') AS normalized,
       len(words) AS n_words
FROM (SELECT post_id, regexp_extract_all(text, '[\p{L}\p{N}]+') AS words FROM masked)
"""

TFIDF_WEIGHTS = f"""
WITH {_COUNTS},
rated AS (
    SELECT *, ln((1 + (SELECT count(*) FROM posts WHERE subset = 'train')) / (1 + n_posts)) + 1 AS idf FROM known
)
SELECT post_id, term, idf,
       occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY post_id)) AS weight
FROM rated
"""

NEAREST_TRAINING_POSTS = f"""
WITH {_NEIGHBORS} SELECT post_id, rank, neighbor_id, neighbor_topic, squared_distance FROM neighbors
"""

KNN_TOPIC_SWEEP = f"""
WITH {_NEIGHBORS},
swept AS (SELECT unnest(range(1, 8))::INT AS parameter),
judged AS (
    SELECT post_id, topic, parameter, neighbor_topic AS predicted_topic
    FROM neighbors JOIN swept ON rank <= parameter GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY post_id, parameter ORDER BY count(*) DESC, neighbor_topic) = 1
), {_SWEEP_SCORES}
SELECT * RENAME (parameter AS k) FROM sweep
"""

NAIVE_BAYES_TOPIC_SWEEP = f"""
WITH {NAIVE_BAYES_PREDICTIONS}, judged AS (FROM predictions WHERE subset = 'dev'), {_SWEEP_SCORES}
SELECT * RENAME (parameter AS alpha) FROM sweep
"""

TOPIC_CONFUSION_MATRIX = f"""
WITH {NAIVE_BAYES_PREDICTIONS}
SELECT topic, predicted_topic, count(*) AS n_posts,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share_of_topic,
       count(*) / sum(count(*)) OVER (PARTITION BY predicted_topic) AS share_of_predicted
FROM predictions WHERE subset = 'dev' AND parameter = 0.1 GROUP BY topic, predicted_topic
"""
