"""DuckDB reference queries that the tests compare with each streaming job's final output table."""

from quadrille.functions.sql import TOKEN_PATTERN
from quadrille.plans.synonyms.sql import DELIVERED_NGRAMS
from quadrille.plans.topics.sql import NAIVE_BAYES_PREDICTIONS

STREAM_WORD_COUNTS = f"""
WITH {DELIVERED_NGRAMS}
SELECT word, count(*) AS occurrences, sum(ngram_count)::BIGINT AS total
FROM (SELECT unnest(regexp_extract_all(lower(ngram), {TOKEN_PATTERN})) AS word, ngram_count FROM delivered)
GROUP BY word
"""

STREAM_HOURLY_DELAYS = """
SELECT origin, date_trunc('hour', utc) AS hour_start, count(*) AS n_flights,
       count(*) FILTER (cancelled = 1) AS n_cancelled, count(*) FILTER (dep_del15 = 1) AS n_delayed,
       avg(dep_delay) AS mean_dep_delay
FROM (SELECT DISTINCT * FROM flights) WHERE utc IS NOT NULL GROUP BY 1, 2
"""

STREAM_WEATHER_ALERTS = """
SELECT flight_id, origin, count(DISTINCT report_id) AS n_reports, max(observed_utc) AS last_observed_utc
FROM flights JOIN weather_reports
  ON airport = origin AND observed_utc > utc - INTERVAL 4 HOUR AND observed_utc <= utc - INTERVAL 2 HOUR
WHERE thunderstorm = 1 OR ice = 1 OR snow = 1 OR fog = 1
GROUP BY flight_id, origin
"""

STREAM_TOPIC_SCORING = f"""
WITH {NAIVE_BAYES_PREDICTIONS}
SELECT post_id, predicted_topic, log_score FROM predictions WHERE parameter = 0.1
"""
