"""Test column expressions and text line formats on hand-picked values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import array, size

from quadrille.functions import text
from quadrille.functions.delays import delay_bin, exceeds
from quadrille.functions.messages import extract_message_body
from quadrille.functions.times import (
    MICROS_PER_HOUR,
    from_epoch_micros,
    to_epoch_micros,
    truncate_to_period,
)
from quadrille.runtime import create_local_df
from quadrille.sources.stripe_text import (
    format_stripe_lines,
    parse_stripe_lines,
    parse_word_list,
)
from tests.support import collect_tuples


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
        return [result for (result,) in collect_tuples(df.select(expression))]

    return evaluate_expression


def test_words_split_on_any_whitespace_and_keep_punctuation(evaluate):
    assert evaluate(text.split_words("x"), [" It's\u00a0A\u2003 МОСТ,", "", None]) == [
        ["it's", "a", "мост,"],
        [],
        [],
    ]


def test_terms_are_runs_of_two_or_more_word_characters(evaluate):
    assert evaluate(text.terms("x"), ["A É1-é_ 𐐀 ٤٢🙂it's"]) == [
        ["é1", "é_", "٤٢", "it"]
    ]


def test_ngrams_of_short_inputs_are_empty(evaluate):
    assert evaluate(
        text.word_ngrams(text.split_on_whitespace("x"), 2), ["a b c", "a", ""]
    ) == [["a b", "b c"], [], []]
    assert evaluate(text.char_ngrams("x"), ["A \t🙂", "a\n", "a"]) == [
        ["a ", " 🙂", "a 🙂"],
        ["a\n"],
        [],
    ]


def test_stemming_is_idempotent(evaluate):
    assert (
        evaluate(text.stem_text("x"), ["Paper_Kites 2021!", " pape kite nnnn"])
        == [" pape kite nnnn"] * 2
    )


def test_long_texts_are_not_truncated(evaluate):
    message = "Subject: none\n\n" + "kite lamp\n" * 100_000 + "--\nsigned"
    sizes = array(
        size(text.terms(extract_message_body("x"))),
        size(text.char_ngrams(extract_message_body("x"))),
    )
    assert evaluate(sizes, [message]) == [[200_000, 2 * 999_999 - 3]]


def test_message_parts_can_be_removed_individually(evaluate):
    # Synthetic test message.
    message = "From: nobody\n\nSomeone wrote:\n> old\nnew\n--\nsigned\n"
    assert evaluate(extract_message_body("x"), [message, "From: nobody", None]) == [
        "new",
        "",
        "",
    ]
    assert evaluate(extract_message_body("x", ["quotes"]), [message]) == [
        "From: nobody\n\nnew\n--\nsigned\n"
    ]
    with pytest.raises(ValueError, match="footer"):
        extract_message_body("x", ["footer"])


def test_delay_bins_and_flags_at_boundary_values(evaluate):
    expected_bins = {
        -1: 0,
        0: 1,
        14.9: 1,
        15: 2,
        29: 2,
        30: 3,
        43.9: 3,
        44: -1,
        44.5: -1,
        45: 4,
        None: -1,
    }
    assert evaluate(delay_bin("x"), expected_bins, "double") == list(
        expected_bins.values()
    )
    assert evaluate(delay_bin("x", third_bin_end=45), [44.5], "double") == [3]
    assert evaluate(exceeds("x"), [15, 15.1, None], "double") == [0, 1, 0]


def test_hour_truncation_ignores_session_time_zone(evaluate):
    times = [
        datetime(2016, 3, 13, 2, 30),
        datetime(2016, 11, 6, 1, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 1),
    ]
    hours = evaluate(
        from_epoch_micros(truncate_to_period(to_epoch_micros("x"), MICROS_PER_HOUR)),
        times,
        "timestamp_ntz",
    )
    assert hours == [time.replace(minute=0, second=0, microsecond=0) for time in times]


def test_stripe_lines_round_trip_quotes_and_backslashes(spark):
    words = sorted(["it's", '"', "'\"", "\\", "\\'", "})", "a,"])
    stripes_df = create_local_df(
        spark, [(word, words) for word in words], "term string, stripe array<string>"
    )
    assert collect_tuples(
        parse_stripe_lines(format_stripe_lines(stripes_df)).drop("line")
    ) == collect_tuples(stripes_df)


def test_parses_externally_written_stripes_and_word_lists(spark):
    lines_df = create_local_df(
        spark,
        [("('zone', {'war', \"don't\"})",), ("('bare', set())",), ("",)],
        "line string",
    )
    assert collect_tuples(parse_stripe_lines(lines_df).drop("line")) == [
        ("zone", ["don't", "war"]),
        ("bare", []),
    ]
    assert collect_tuples(
        parse_word_list(create_local_df(spark, [("['b', \"a's\"]",)], "line string"))
    ) == [(1, "b"), (2, "a's")]
