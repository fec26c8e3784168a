"""DuckDB reference queries that the tests use to verify the output of the flight jobs."""

from collections.abc import Iterable

from quadrille.sources.schemas import (
    DELAY_MEASURES,
    DELAY_STATES,
    HAZARD_FLAGS_2H,
    HAZARDS,
    HORIZONS,
    PAGERANKS,
    PREVIOUS_DELAYS,
    SCHEMAS,
    SIDES,
    TRAILING_DELAYS,
)


def _format_and_join(template: str, values: Iterable, separator: str = ", ") -> str:
    return separator.join(template.format(value) for value in values)


_UNION = " UNION ALL "
_RECORDS = "records AS (SELECT DISTINCT * FROM flight_features)"
_TIMED = """
timed AS (
    SELECT *, utc - INTERVAL 2 HOUR AS cutoff,
           CASE WHEN dep_delay IS NOT NULL
                THEN utc + to_microseconds((greatest(dep_delay, 0) * 60000000)::BIGINT) END AS dep_known,
           CASE WHEN crs_elapsed_time + arr_delay IS NOT NULL
                THEN utc + to_microseconds((greatest(crs_elapsed_time + arr_delay, 0) * 60000000)::BIGINT)
           END AS arr_known
    FROM (SELECT DISTINCT * FROM flights)
)"""

FLIGHT_DELAY_PROFILE = _format_and_join(
    """SELECT '{0}' AS measure, count({0}) AS n_values, count(*) - count({0}) AS n_nulls, min({0}) AS min_value,
              max({0}) AS max_value, avg({0}) AS mean_value, stddev_samp({0}) AS std_dev FROM flights""",
    DELAY_MEASURES,
    _UNION,
)

BUSIEST_ROUTES = """
SELECT origin, dest, count(*) AS n_flights, row_number() OVER (ORDER BY count(*) DESC, origin, dest) AS rank
FROM flights GROUP BY origin, dest
"""

FLIGHT_EDA_REPORT = _UNION.join(
    f"""
    SELECT '{report}' AS report, origin, {dest}::VARCHAR AS dest, {period}::INT AS period,
           count(*) AS n_flights, count(*) FILTER (dep_del15 = 1) AS n_delayed,
           {_format_and_join("avg({0}) AS avg_{0}", DELAY_MEASURES)},
           {_format_and_join("count({0}_delay) AS n_{0}_delay", ["dep", "weather", "nas", "late_aircraft"])}
    FROM flights GROUP BY 2, 3, 4"""
    for report, dest, period in [
        ("route", "dest", "NULL"),
        ("origin_quarter", "NULL", "quarter"),
        ("origin_month", "NULL", "month"),
        ("route_month", "dest", "month"),
    ]
)

DELAY_CAUSE_MEANS = """
SELECT CASE grouping(origin, quarter) WHEN 0 THEN 'route_quarter' WHEN 1 THEN 'route' ELSE 'overall' END AS report,
       origin, dest, quarter, avg(dep_delay) AS mean_all,
       count(*) FILTER (dep_del15 = 1 AND weather_delay > 1) AS n_weather,
       avg(dep_delay) FILTER (dep_del15 = 1 AND weather_delay > 1) AS mean_weather,
       count(*) FILTER (dep_del15 = 1 AND nas_delay > 1) AS n_nas,
       avg(dep_delay) FILTER (dep_del15 = 1 AND nas_delay > 1) AS mean_nas
FROM flights GROUP BY GROUPING SETS ((), (origin, dest), (origin, dest, quarter))
"""

DIVERTED_DELAY_REPORT = """
SELECT origin, month, count(*) AS n_diverted, count(*) FILTER (div_distance > 1) AS n_landed_away,
       avg(div_actual_elapsed_time) AS mean_elapsed
FROM flights WHERE dep_del15 = 1 AND div_distance IS NOT NULL
GROUP BY GROUPING SETS ((origin, month), ())
"""

DIVERTED_DELAYED_FLIGHTS = """
SELECT flight_id, fl_date, origin, dest, dep_delay, div_distance, div_actual_elapsed_time, count(*) AS n_rows
FROM flights WHERE dep_del15 = 1 AND div_distance IS NOT NULL GROUP BY ALL
"""

AIRCRAFT_DELAY_CHAINS = """
WITH legs AS (
    SELECT *, row_number() OVER (PARTITION BY tail_num, fl_date ORDER BY utc, flight_id) AS leg,
           count(*) OVER (PARTITION BY tail_num, fl_date) AS n_legs
    FROM (SELECT DISTINCT * FROM flights)
    WHERE cancelled = 0 AND tail_num IS NOT NULL AND utc IS NOT NULL AND dep_delay IS NOT NULL
),
late AS (
    SELECT *, leg - row_number() OVER (PARTITION BY tail_num, fl_date ORDER BY leg) AS island
    FROM legs WHERE dep_delay >= 15
),
chained AS (SELECT *, min(leg) OVER (PARTITION BY tail_num, fl_date, island) AS first_leg FROM late)
SELECT arg_min(flight_id, leg) AS first_flight_id, tail_num, fl_date, arg_min(origin, leg) AS origin,
       arg_min(dep_delay, leg) AS first_delay, count(*) AS n_flights,
       coalesce(sum(dep_delay) FILTER (leg > first_leg), 0) AS later_delay, max(leg) < max(n_legs) AS recovered
FROM chained GROUP BY tail_num, fl_date, island
"""

FREQUENTLY_DELAYED_FLIGHTS = """
WITH services AS (
    SELECT op_unique_carrier, op_carrier_fl_num, origin, dest,
           count(*) AS n_flights, count(*) FILTER (dep_del15 = 1) AS n_delayed
    FROM (SELECT DISTINCT * FROM flights)
    WHERE op_carrier_fl_num IS NOT NULL AND dep_del15 IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (
           ORDER BY n_delayed DESC, n_flights, op_unique_carrier, op_carrier_fl_num, origin, dest
       )::INT AS rank, *, n_delayed / n_flights AS delay_rate
FROM services WHERE n_delayed > 0 QUALIFY rank <= 100
"""

FLIGHT_TABLE_TRIM = """
SELECT flights.* EXCLUDE (
           day_of_week, op_unique_carrier, tail_num, origin_state_fips, origin_wac, dest_state_fips, dest_wac
       ), o.time_zone AS origin_time_zone, d.time_zone AS dest_time_zone
FROM flights LEFT JOIN airports o ON o.airport = origin LEFT JOIN airports d ON d.airport = dest
"""

FLIGHT_VALIDATION = """
WITH counted AS (SELECT *, count(*) AS n_rows FROM flights GROUP BY ALL)
SELECT * FROM (
    SELECT flight_id, unnest([
        CASE WHEN n_rows > 1 THEN 'repeated' END,
        CASE WHEN o.airport IS NULL OR d.airport IS NULL THEN 'unknown_airport' END,
        CASE WHEN origin = dest THEN 'same_airport' END,
        CASE WHEN utc IS NULL THEN 'no_time' END,
        CASE WHEN cancelled = 0 AND dep_delay + dep_del15 IS NULL THEN 'missing_delay' END,
        CASE WHEN (dep_delay >= 15)::INT <> dep_del15 THEN 'flag_mismatch' END,
        CASE WHEN dep_delay NOT BETWEEN -120 AND 1440 THEN 'delay_outlier' END,
        CASE WHEN crs_elapsed_time <= 0 THEN 'bad_duration' END
    ]) AS problem, n_rows
    FROM counted LEFT JOIN airports o ON o.airport = origin LEFT JOIN airports d ON d.airport = dest
) WHERE problem IS NOT NULL
"""

AIRPORT_PAGERANK = """
WITH RECURSIVE routes AS (
    SELECT origin, dest, count(DISTINCT flight_id) AS n FROM flights GROUP BY origin, dest
),
nodes AS (
    SELECT airport, sum(sent)::BIGINT AS departures, sum(taken)::BIGINT AS arrivals, count(*) OVER () AS size
    FROM (SELECT origin AS airport, n AS sent, 0 AS taken FROM routes UNION ALL SELECT dest, 0, n FROM routes)
    GROUP BY airport
),
moves AS MATERIALIZED (
    SELECT a.airport AS origin, b.airport AS dest,
           0.15 / a.size + 0.85 * coalesce(coalesce(n, 0) / nullif(a.departures, 0), 1 / a.size) AS share
    FROM nodes a CROSS JOIN nodes b LEFT JOIN routes ON routes.origin = a.airport AND routes.dest = b.airport
),
walk(step, airport, pagerank) AS (
    SELECT 0, airport, 1 / size FROM nodes
    UNION ALL
    SELECT step + 1, dest, sum(pagerank * share) FROM walk JOIN moves ON origin = airport
    WHERE step < 170 GROUP BY step, dest
)
SELECT airport, departures, arrivals, pagerank FROM nodes JOIN walk USING (airport) WHERE step = 170
"""

ROUTE_COSTS = """
SELECT origin, dest, avg(greatest(arr_delay, 0)) AS cost FROM (SELECT DISTINCT * FROM flights)
WHERE arr_delay IS NOT NULL AND origin <> dest GROUP BY origin, dest
"""

PREVIOUS_DELAY_FEATURES = f"""
WITH {_TIMED},
{_format_and_join(
    '''{0}_lists AS (
    SELECT f.flight_id, list(p.{0}_delay ORDER BY p.{0}_known DESC, p.flight_id DESC)[:5] AS {0}_delays
    FROM timed f JOIN timed p ON p.tail_num = f.tail_num AND p.{0}_known <= f.cutoff GROUP BY f.flight_id)''',
    ["dep", "arr"],
)}
SELECT flight_id, {_format_and_join("dep_delays[{0}] AS prev_dep_delay_fair_{0}", range(1, 6))},
       {_format_and_join("arr_delays[{0}] AS prev_arr_delay_fair_{0}", range(1, 6))},
       list_avg(dep_delays) AS mean_prev_dep_delay
FROM timed LEFT JOIN dep_lists USING (flight_id) LEFT JOIN arr_lists USING (flight_id)
"""

ROUTE_MEDIAN_DELAY = f"""
WITH {_TIMED}
SELECT f.flight_id,
       count(p.dep_delay) FILTER (p.dep_known > f.cutoff - INTERVAL 2 HOUR) AS n_2h,
       median(p.dep_delay) FILTER (p.dep_known > f.cutoff - INTERVAL 2 HOUR) AS od_median_delay_2h,
       count(p.dep_delay) AS n_4h, median(p.dep_delay) AS od_median_delay_4h
FROM timed f LEFT JOIN timed p
  ON p.origin = f.origin AND p.dest = f.dest
 AND p.dep_known > f.cutoff - INTERVAL 4 HOUR AND p.dep_known <= f.cutoff
GROUP BY f.flight_id
"""

AIRPORT_TRAILING_DELAYS = f"""
WITH {_TIMED},
movements AS (
    SELECT origin AS airport, dep_known AS known, dep_delay AS outbound, NULL AS inbound FROM timed
    UNION ALL
    SELECT dest, arr_known, NULL, arr_delay FROM timed
)
SELECT flight_id,
       avg(outbound) FILTER (known > cutoff - INTERVAL 2 HOUR) AS outbound_delay_2h,
       avg(outbound) AS outbound_delay_4h,
       avg(inbound) FILTER (known > cutoff - INTERVAL 2 HOUR) AS inbound_delay_2h,
       avg(inbound) AS inbound_delay_4h
FROM timed LEFT JOIN movements ON airport = origin AND known > cutoff - INTERVAL 4 HOUR AND known <= cutoff
GROUP BY flight_id
"""

_WEATHER_LOOKUPS = [(side, hours) for side in SIDES for hours in HORIZONS]
_WEATHER_COLUMNS = ", ".join(
    f"{side}{hours}.{column} AS {side}_{hazard}_{hours}h"
    for side, hours in _WEATHER_LOOKUPS
    for hazard, column in HAZARDS.items()
)
_WEATHER_JOINS = " ".join(
    f"""LEFT JOIN hourly {side}{hours} ON {side}{hours}.airport = {side}
        AND {side}{hours}.hour_end = date_trunc('hour', utc - INTERVAL {hours} HOUR)"""
    for side, hours in _WEATHER_LOOKUPS
)

FLIGHT_WEATHER_JOIN = f"""
WITH hourly AS (
    SELECT airport, date_trunc('hour', observed_utc) + INTERVAL 1 HOUR AS hour_end,
           {_format_and_join("max({0}) AS {0}", HAZARDS.values())}
    FROM weather_reports GROUP BY 1, 2
)
SELECT flight_id, {_WEATHER_COLUMNS} FROM (SELECT DISTINCT * FROM flights) {_WEATHER_JOINS}
"""

FLIGHT_MODEL_TABLE = f"""
WITH ranks AS MATERIALIZED ({AIRPORT_PAGERANK})
SELECT flight_id, utc - INTERVAL 2 HOUR AS utc2h, year, month, day_of_week,
       coalesce(dep_del15 = 1, false)::INT AS label,
       {_format_and_join("coalesce({0}, 0) AS {0}", HAZARD_FLAGS_2H + TRAILING_DELAYS[::2])},
       coalesce(prev_dep_delay_fair_1, 0) AS prev_dep_delay_fair_1,
       coalesce(mean_prev_dep_delay, 0) AS mean_prev_dep_delay,
       o.pagerank AS origin_pagerank, d.pagerank AS dest_pagerank
FROM (SELECT DISTINCT * FROM flights WHERE cancelled = 0 AND diverted = 0 AND utc IS NOT NULL)
JOIN ({FLIGHT_WEATHER_JOIN}) USING (flight_id)
JOIN ({ROUTE_MEDIAN_DELAY}) USING (flight_id)
JOIN ({AIRPORT_TRAILING_DELAYS}) USING (flight_id)
JOIN ({PREVIOUS_DELAY_FEATURES}) USING (flight_id)
JOIN ranks o ON o.airport = origin JOIN ranks d ON d.airport = dest
"""

_KINDS = {"string": "string", "timestamp_ntz": "timestamp"}
_COLUMN_COUNTS = _UNION.join(
    f"""SELECT '{name}' AS column_name, '{_KINDS.get(data_type, "number")}' AS kind, count(*) AS n_rows,
               count(*) - count({name}) AS n_nulls, count(DISTINCT {name}) AS n_distinct FROM flight_features"""
    for name, data_type in map(str.split, SCHEMAS["flight_features"].split(","))
)

FEATURE_COLUMN_PROFILE = f"""
SELECT *, kind = 'string' OR (kind = 'number' AND n_distinct <= 20) AS categorical FROM ({_COLUMN_COUNTS})
"""

_DELAY_BIN = """
    CASE WHEN {0} < 0 THEN 0 WHEN {0} < 44 THEN floor({0} / 15)::INT + 1 WHEN {0} >= 45 THEN 4 ELSE -1 END
    AS {0}_binned"""

BINNED_DELAY_FEATURES = f"""
WITH {_RECORDS}
SELECT record_id, year, dep_del15, {_format_and_join("coalesce({0}, -1) AS {0}", HAZARD_FLAGS_2H + DELAY_STATES)},
       {_format_and_join(_DELAY_BIN, PREVIOUS_DELAYS)}
FROM records WHERE dep_del15 IS NOT NULL
"""

WEIGHTED_TRAINING_TABLE = f"""
WITH {_RECORDS},
split AS (
    SELECT *, CASE WHEN year(utc2h) <= 2017 THEN 'train' ELSE 'test' END AS subset,
           coalesce(dep_del15 = 1, false)::INT AS label
    FROM records WHERE cancelled = 0 AND diverted = 0 AND year(utc2h) <= 2018
)
SELECT record_id, subset, label,
       count(*) FILTER (subset = 'train') OVER ()
           / nullif(2 * count(*) FILTER (subset = 'train') OVER (PARTITION BY label), 0) AS weight,
       {_format_and_join("coalesce({0} > 15, false)::INT AS {0}_binary", TRAILING_DELAYS)}
FROM split
"""

_FILLED_STRINGS = "coalesce(op_unique_carrier, '0') AS op_unique_carrier, origin, dest"
_STRING_COLUMNS = ["op_unique_carrier", "origin", "dest"]

INDEXED_FEATURE_TABLE = f"""
WITH {_RECORDS},
filled AS (
    SELECT record_id, {_FILLED_STRINGS}, coalesce(dep_del15, 0) AS dep_del15,
           coalesce(prev_dep_delay_fair_1, 0) AS prev_dep_delay_fair_1
    FROM records WHERE year <= 2018 AND dep_time + dep_delay + arr_time + arr_delay IS NOT NULL
),
counted AS (SELECT *, {_format_and_join("count(*) OVER (PARTITION BY {0}) AS n_{0}", _STRING_COLUMNS)} FROM filled)
SELECT * EXCLUDE ({_format_and_join("n_{0}", _STRING_COLUMNS)}),
       {_format_and_join("(dense_rank() OVER (ORDER BY n_{0} DESC, {0}) - 1)::INT AS {0}_index", _STRING_COLUMNS)}
FROM counted
"""

CATEGORY_ONE_HOT = f"""
WITH {_RECORDS},
cells AS (
    SELECT record_id, year, unnest([0, 1, 2]) AS part, unnest([op_unique_carrier, origin, dest]) AS category
    FROM (SELECT record_id, year, {_FILLED_STRINGS} FROM records)
),
places AS (
    SELECT part, category, (row_number() OVER (ORDER BY part, count(*) DESC, category) - 1)::INT AS place
    FROM cells WHERE year <= 2017 GROUP BY part, category
)
SELECT record_id, (SELECT count(*)::INT FROM places) AS width,
       coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS positions
FROM cells LEFT JOIN places USING (part, category) GROUP BY record_id
"""

_RANK_SUM = """
    SELECT '{0}' AS feature, count(*) FILTER (dep_del15 = 1) AS positives,
           count(*) FILTER (dep_del15 = 0) AS negatives, sum(mean_rank) FILTER (dep_del15 = 1) AS rank_sum
    FROM (
        SELECT dep_del15, rank() OVER (ORDER BY {0}) + (count(*) OVER (PARTITION BY {0}) - 1) / 2 AS mean_rank
        FROM records WHERE dep_del15 IN (0, 1) AND {0} IS NOT NULL
    )"""

FEATURE_AUC_RANKING = f"""
WITH {_RECORDS},
areas AS (
    SELECT feature, positives, negatives,
           (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM ({_format_and_join(_RANK_SUM, [*TRAILING_DELAYS, *PAGERANKS, *PREVIOUS_DELAYS, "mean_prev_dep_delay"], _UNION)})
)
SELECT *, row_number() OVER (ORDER BY round(auc, 9) DESC NULLS LAST, feature)::INT AS rank FROM areas
"""

_RULE_CONFUSION = """
    SELECT '{0}' AS feature, year,
           count(*) FILTER (dep_del15 = 1 AND flagged) AS tp, count(*) FILTER (dep_del15 = 1 AND NOT flagged) AS fn,
           count(*) FILTER (dep_del15 = 0 AND flagged) AS fp, count(*) FILTER (dep_del15 = 0 AND NOT flagged) AS tn
    FROM (SELECT *, coalesce({0} > 15, false) AS flagged FROM records)
    WHERE cancelled = 0 AND diverted = 0 AND dep_del15 IN (0, 1) GROUP BY year"""

DELAY_FLAG_SCORECARD = f"""
WITH {_RECORDS},
scored AS (
    SELECT *, (tp + tn) / (tp + fn + fp + tn) AS accuracy,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_delayed,
           coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS f1_punctual
    FROM ({_format_and_join(_RULE_CONFUSION, TRAILING_DELAYS, _UNION)})
)
SELECT *, ((tp + fn) * f1_delayed + (tn + fp) * f1_punctual) / (tp + fn + fp + tn) AS weighted_f1 FROM scored
"""
