"""DuckDB reference queries that the tests use to validate the output of the specimen jobs."""

from quadrille.functions.sql import TOKEN_PATTERN

_RECORDS = f"""
split AS (SELECT line_id, regexp_extract_all(line, {TOKEN_PATTERN}) AS pieces FROM mushroom_lines),
indexed AS (
    SELECT *, [coalesce(try_cast(regexp_extract(item, '^([0-9]+):', 1) AS INT), 126) FOR item IN pieces[2:]] AS listed
    FROM split
),
records AS (
    SELECT line_id, IF(8 * row_number() OVER (ORDER BY line_id) <= 7 * count(*) OVER (), 'train', 'test') AS subset,
           pieces[1]::INT AS label, list_sort(list_distinct(listed)) AS features
    FROM indexed WHERE pieces[1] IN ('0', '1') AND coalesce(list_max(listed), 0) < 126
)"""

MUSHROOM_RECORD_LOAD = f"""
WITH {_RECORDS},
given AS (
    SELECT try_cast(pieces[1] AS INT) AS feature, min(pieces[2]) AS name
    FROM (SELECT regexp_extract_all(line, {TOKEN_PATTERN}) AS pieces FROM mushroom_names)
    WHERE len(pieces) = 3 AND regexp_full_match(pieces[1], '[0-9]+') GROUP BY 1
),
naming AS (
    SELECT list(coalesce(name, 'unknown') ORDER BY feature) AS names
    FROM range(126) AS every(feature) LEFT JOIN given USING (feature)
)
SELECT line_id, coalesce(subset, 'rejected') AS subset, label, features,
       [names[feature + 1] FOR feature IN features] AS feature_names
FROM naming, mushroom_lines LEFT JOIN records USING (line_id)
"""

MUSHROOM_FEATURE_COVARIANCE = f"""
WITH {_RECORDS},
ones AS (SELECT line_id, unnest(features) AS feature FROM records WHERE subset = 'train'),
singles AS (
    SELECT feature::INT AS feature, count(line_id) AS n
    FROM range(126) AS every(feature) LEFT JOIN ones USING (feature) GROUP BY 1
),
doubles AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n
    FROM ones a JOIN ones b USING (line_id) GROUP BY ALL
),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.n AS count_a, b.n AS count_b,
           coalesce(doubles.n, 0) AS count_both
    FROM singles a JOIN singles b ON a.feature <= b.feature
    LEFT JOIN doubles ON doubles.feature_a = a.feature AND doubles.feature_b = b.feature
)
SELECT pairs.*, (m * count_both - count_a * count_b) / nullif(m * (m - 1), 0) AS covariance
FROM pairs, (SELECT count(*) AS m FROM records WHERE subset = 'train')
"""
