"""Input table schemas and column groups for the flight tables."""

from __future__ import annotations

from collections.abc import Iterable

# Hours before departure at which the weather and the trailing delays are looked up.
HORIZONS = (2, 4)
SIDES = ("origin", "dest")
# Maps the short hazard names used in feature columns to their weather report columns.
HAZARDS = {"ts": "thunderstorm", "ice": "ice", "snow": "snow", "fog": "fog"}
STATE_YEARS = (2015, 2016, 2017, 2018)
N_PREVIOUS_LEGS = 5

DELAY_CAUSES = [
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
]
DELAY_MEASURES = ["arr_delay", "dep_delay", *DELAY_CAUSES]
OUTCOME_COLUMNS = [
    "cancelled",
    "diverted",
    "dep_time",
    "dep_delay",
    "dep_del15",
    "arr_time",
    "arr_delay",
]
HAZARD_FLAGS = [
    f"{side}_{hazard}_{hours}h"
    for side in SIDES
    for hours in HORIZONS
    for hazard in HAZARDS
]
HAZARD_FLAGS_2H = [flag for flag in HAZARD_FLAGS if flag.endswith("_2h")]
TRAILING_DELAYS = [
    f"{scope}_delay_{hours}h"
    for scope in ("od_median", "outbound", "inbound")
    for hours in HORIZONS
]
DELAY_STATES = [
    f"delay_state_{year}_{hours}h" for year in STATE_YEARS for hours in HORIZONS
]
PAGERANKS = ["origin_pagerank", "dest_pagerank"]
PREVIOUS_DELAYS = [
    f"prev_{event}_delay_fair_{leg}"
    for event in ("dep", "arr")
    for leg in range(1, N_PREVIOUS_LEGS + 1)
]


def _format_ddl_fields(columns: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{column} {data_type}" for column in columns)


SCHEMAS = {
    "flights": f"""
        flight_id bigint, year int, quarter int, month int, day_of_month int, day_of_week int,
        fl_date date, op_unique_carrier string, op_carrier_airline_id bigint, op_carrier_fl_num int,
        tail_num string, origin string, origin_state_fips int, origin_wac int,
        dest string, dest_state_fips int, dest_wac int, utc timestamp_ntz, crs_dep_time int,
        dep_time int, dep_delay double, dep_del15 double, arr_time int, arr_delay double,
        cancelled double, diverted double, crs_elapsed_time double, actual_elapsed_time double,
        distance double, distance_group int, {_format_ddl_fields(DELAY_CAUSES, "double")},
        div_distance double, div_actual_elapsed_time double""",
    "flight_features": f"""
        record_id bigint, utc timestamp_ntz, utc2h timestamp_ntz, year int, quarter int, month int,
        day_of_month int, day_of_week int, dep_hour int, op_unique_carrier string,
        op_carrier_airline_id bigint, op_carrier_fl_num int, origin string, dest string,
        distance_group int, cancelled double, diverted double, dep_time int, dep_delay double,
        dep_del15 double, arr_time int, arr_delay double, {_format_ddl_fields(HAZARD_FLAGS, "int")},
        {_format_ddl_fields(TRAILING_DELAYS, "double")}, {_format_ddl_fields(DELAY_STATES, "int")},
        {_format_ddl_fields(PAGERANKS + PREVIOUS_DELAYS, "double")}, mean_prev_dep_delay double""",
    "weather_reports": f"""
        report_id bigint, airport string, observed_utc timestamp_ntz, {_format_ddl_fields(HAZARDS.values(), "int")}""",
    "airports": "airport string, airport_name string, time_zone string, latitude double, longitude double",
    "ngrams": "ngram string, ngram_count bigint, pages_count bigint, books_count bigint",
    "ngram_lines": "file_name string, line string",
    "stop_words": "word string",
    "doc_lines": "line string",
    "posts": "post_id bigint, subset string, topic string, body string",
    "raw_posts": "message_id bigint, subset string, newsgroup string, message string",
    "mushroom_lines": "line_id bigint, line string",
    "mushroom_names": "line string",
}
