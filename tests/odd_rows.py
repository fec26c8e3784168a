"""Small edge-case tables with nulls, duplicates, ties, boundary values and malformed text.

All data is synthetic, including the corrupted lines and the message headers.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from quadrille.plans.topics.corpus import TOPICS
from quadrille.sources import schemas

WORDS = [
    *[
        "the",
        "The",
        "of",
        "kite",
        "KITE",
        "lamp",
        "moss",
        "reed",
        "tide",
        "space",
        "graphics",
        "x",
        "42",
        "a_b",
    ],
    *[
        "it's",
        '"said"',
        "both'\"",
        "back\\",
        "\\'",
        "{a},",
        "Éclair",
        "МОСТ",
        "٤٢",
        "Ａz",
        "𐐀𐐀",
        "🙂",
        "w" * 300,
    ],
]
WORD_SEPARATORS = [" ", " ", " ", " ", "  ", "\u00a0", "\u2003", "\u0085"]
AIRPORTS = ["HUB", "HUB", "HUB", "AAA", "BBB", "aaa", "AAA ", ""]
DELAYS = [
    None,
    -121.0,
    -120.0,
    -5.0,
    -0.0,
    0.0,
    0.5,
    14.9,
    15.0,
    15.5,
    30.0,
    44.0,
    44.5,
    45.0,
    60.0,
    1440.0,
    1441.0,
]
# The spring-forward DST transition in the test session's time zone, and two year boundaries.
BOUNDARY_TIMESTAMPS = [
    datetime(2016, 3, 13),
    datetime(2017, 12, 31, 18),
    datetime(2018, 12, 31, 18),
]


def make_edge_case_tables():
    """Return deterministic edge-case rows for every input table."""
    rng = Random(7)
    return {
        "stop_words": [{"word": word} for word in ("the", "of", "absent")],
        "ngrams": _with_duplicates(rng, [_make_ngram(rng) for _ in range(40)]),
        "ngram_lines": _with_duplicates(rng, _make_ngram_lines(rng)),
        "doc_lines": _with_duplicates(rng, _make_doc_lines(rng)),
        "posts": _make_posts(rng),
        "raw_posts": _with_duplicates(
            rng, [_make_message(rng, index) for index in range(70)]
        ),
        "mushroom_lines": _make_specimen_lines(rng),
        "mushroom_names": _make_feature_name_lines(),
        "airports": [
            {"airport": code, "airport_name": "Field", "time_zone": time_zone}
            for code, time_zone in [
                ("HUB", "America/Denver"),
                ("AAA", None),
                ("BBB", "UTC"),
                ("IDLE", "UTC"),
            ]
        ],
        "flights": _with_duplicates(
            rng, [_make_flight(rng, flight_id) for flight_id in range(300)]
        ),
        "weather_reports": _with_duplicates(
            rng, [_make_weather_report(rng, report_id) for report_id in range(200)]
        ),
        "flight_features": _with_duplicates(
            rng, [_make_feature_record(rng, record_id) for record_id in range(150)]
        ),
    }


def _with_duplicates(rng, rows):
    """Return the rows shuffled, with random duplicates and many copies of the first row to simulate skew."""
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_text(rng, max_words, separators=WORD_SEPARATORS):
    return "".join(
        rng.choice(separators) + word
        for word in rng.choices(WORDS, k=rng.randint(0, max_words))
    )


def _make_timestamp(rng):
    timestamp = rng.choice(BOUNDARY_TIMESTAMPS) + timedelta(
        minutes=30 * rng.randrange(24)
    )
    return rng.choice(
        [
            None,
            timestamp - timedelta(microseconds=1),
            timestamp + timedelta(microseconds=1),
            *[timestamp] * 9,
        ]
    )


def _make_ngram(rng):
    return {
        "ngram": _make_text(rng, 5),
        "ngram_count": rng.choice([1, 1, 2, 5_000_000_000]),
    }


def _make_ngram_lines(rng):
    counts = [
        "3",
        "007",
        "0",
        "999999999999",
        "1000000000000",
        "",
        "-4",
        "1,000",
        " 5",
        "5 ",
        "٤",
        "+2",
        "count",
    ]
    lines = [f"{_make_text(rng, 5)}\t{rng.choice(counts[:2])}\t2\t1" for _ in range(30)]
    lines += [
        "\t".join([_make_text(rng, 5), *rng.choices(counts, k=rng.randrange(6))])
        for _ in range(40)
    ]
    lines += ["", "\t", "\t9", "newcomer lamp\t0", "lonely\t1"]
    return [
        {"file_name": f"part-{rng.randrange(3)}.txt", "line": line} for line in lines
    ]


def _make_doc_lines(rng):
    lines = [
        f"doc{rng.randrange(30)}\t{_make_text(rng, 6, [*WORD_SEPARATORS, chr(9)])}"
        for _ in range(40)
    ]
    lines += [
        "",
        "no tab here",
        "\tkite lamp",
        "blank\t",
        "Doc1\tkite lamp kite",
        "é\tlamp kite ",
        "stop\tthe of",
    ]
    return [{"line": line} for line in lines]


def _make_posts(rng):
    bodies = [
        _make_text(rng, 15, [*WORD_SEPARATORS, "\n", "\t\t", ", ", "-"])
        for _ in range(40)
    ]
    bodies += [
        None,
        None,
        "",
        "",
        "?!",
        "x",
        "a b c",
        "ab",
        "kite " * 500,
        *[bodies[0]] * 20,
    ]
    posts = [
        {
            "subset": rng.choice(["train", "train", "dev", "test"]),
            "topic": rng.choice(TOPICS),
            "body": body,
        }
        for body in bodies
    ]
    posts += [
        {"subset": "dev", "topic": "unheard.of", "body": "kite lamp unseen"},
        {"subset": "dev", "topic": TOPICS[0], "body": "wholly unseen"},
        {"subset": "Train", "topic": TOPICS[0], "body": "kite elsewhere"},
    ]
    return [
        {"post_id": post_id, **post}
        for post_id, post in zip(rng.sample(range(-99, 99), len(posts)), posts)
    ]


def _make_message(rng, index):
    lines = [
        "kite lamp",
        "moss  ",
        "",
        " ",
        "--",
        "-- ",
        "- -",
        "\t---\r",
        "> quoted",
        " > kept",
        "| piped",
    ]
    lines += [
        "Someone writes:",
        "Someone Writes:",
        "In article 1",
        "see In article",
        "Quoted from x",
        "\u00a0",
    ]
    body = "\n".join(rng.choices(lines, k=rng.randrange(8)))
    header = "From: nobody@example.invalid"
    malformed = [None, header, f"{header}\r\n\r\n{body}", f"\n\n{body}"]
    return {
        "message_id": (index - 20) * 10**15,
        "subset": rng.choice(["train", "test", "test", "other"]),
        "newsgroup": rng.choice([*TOPICS, *TOPICS, "rec.kites", "SCI.SPACE"]),
        "message": rng.choice(malformed + [f"{header}\n\n{body}"] * 8),
    }


def _make_specimen_lines(rng):
    lines = [
        " ".join(
            [
                str(label),
                *[f"{rng.randrange(6 * label, 6 * label + 9)}:1" for _ in range(5)],
            ]
        )
        for label in rng.choices([0, 1], k=50)
    ]
    lines += [
        "1",
        " 0\t125:0  3:1.0 3:1 ",
        "1 0007:",
        "0 5:a:b",
        "1\u00a04:1",
        *[lines[0]] * 25,
    ]
    lines += [
        "",
        " ",
        "? 1:1",
        "01 1:1",
        "2 1:1",
        "1 126:1",
        "1 x:1",
        "1 -1:1",
        "1 3",
        "1 :1",
        "1 ٤:1",
    ]
    lines += [f"1 {'9' * 30}:1"]
    line_ids = rng.sample(range(-(10**17), 10**17), len(lines))
    return [
        {"line_id": line_id, "line": line} for line_id, line in zip(line_ids, lines)
    ]


def _make_feature_name_lines():
    lines = [f"{index}\ttrait={index}\tq" for index in range(10)]
    lines += ["3 a=first q", "11\ttoo few", "12\ttwo", "13\tfar too many"]
    lines += ["x\tname\tq", "0125\tlast\tq", "200\tz\tq", ""]
    return [{"line": line} for line in lines]


def _make_schedule(rng):
    flight_date = rng.choice(BOUNDARY_TIMESTAMPS) + timedelta(days=rng.randrange(2))
    return {
        "year": flight_date.year,
        "quarter": (flight_date.month + 2) // 3,
        "month": flight_date.month,
        "day_of_month": flight_date.day,
        "day_of_week": flight_date.isoweekday(),
        "fl_date": flight_date.date(),
        "op_unique_carrier": rng.choice(["Q1", "q1"]),
        "op_carrier_airline_id": 1,
        "op_carrier_fl_num": rng.choice([None, 1, 2]),
        "origin": rng.choice([*AIRPORTS, "OUT"]),
        "dest": rng.choice([*AIRPORTS, "END"]),
        "utc": _make_timestamp(rng),
        "distance": 300.0,
        "distance_group": 2,
        "dep_del15": rng.choice([None, 0.0, 0.0, 1.0, 1.0]),
        **{name: rng.choice([0.0] * 7 + [1.0]) for name in ("cancelled", "diverted")},
        **{
            name: rng.choice([None, 1, 900, 1430, 2400])
            for name in ("crs_dep_time", "dep_time", "arr_time")
        },
        **{name: rng.choice(DELAYS) for name in ("dep_delay", "arr_delay")},
    }


def _make_flight(rng, flight_id):
    duration_columns = [
        "crs_elapsed_time",
        "actual_elapsed_time",
        "div_actual_elapsed_time",
    ]
    return {
        "flight_id": flight_id,
        "tail_num": rng.choice([None, "T1", "T1", "T1", "t1", "T2", ""]),
        **_make_schedule(rng),
        **{
            name: rng.choice([None, -5.0, 0.0, 30.0, 60.0, 60.0, 90.0])
            for name in duration_columns
        },
        **{
            name: rng.choice([None, None, 0.0, 1.0, 20.0])
            for name in [*schemas.DELAY_CAUSES, "div_distance"]
        },
    }


def _make_weather_report(rng, report_id):
    return {
        "report_id": report_id,
        "airport": rng.choice([None, *AIRPORTS]),
        "observed_utc": _make_timestamp(rng),
        **{
            hazard: rng.choice([None, 0, 0, 0, 1])
            for hazard in schemas.HAZARDS.values()
        },
    }


def _make_feature_record(rng, record_id):
    delay_columns = [
        *schemas.TRAILING_DELAYS,
        *schemas.PREVIOUS_DELAYS,
        "mean_prev_dep_delay",
    ]
    return {
        "record_id": record_id,
        **_make_schedule(rng),
        "utc2h": _make_timestamp(rng),
        "op_unique_carrier": rng.choice([None, "0", "Q1", f"new{record_id}"]),
        "origin_pagerank": 0.25,
        **{
            name: rng.choice([None, 0, 1])
            for name in schemas.HAZARD_FLAGS + schemas.DELAY_STATES
        },
        **{name: rng.choice(DELAYS) for name in delay_columns},
    }
