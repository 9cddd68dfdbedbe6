"""Edge case tests for column expressions."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelrank.functions import text, times, vectors
from reelrank.schemas import conform_to_schema

NAN, INF = float("nan"), float("inf")


def apply(spark, column_fn, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_title_and_year(spark):
    cases = {
        "Alpha (1999)": ("Alpha", 1999),
        "Beta, The (Le Beta) (2012)": ("Beta, The (Le Beta)", 2012),
        "No Year ": ("No Year ", 1970),
        "Series (2007-2010)": ("Series (2007-2010)", 1970),
        "Twice (1984) (2010)": ("Twice", 1984),
        "Cut (2001) Extended": ("Cut", 2001),
        "Tight(1999)": ("Tight", 1999),
        "(1999) Lead": ("(1999) Lead", 1999),
        " Gap\n\t  (1999)": (" Gap\n\t", 1999),
        "🎬 (2020)": ("🎬", 2020),
        "": ("", 1970),
        None: (None, 1970),
    }
    titles = apply(spark, text.clean_title, "string", cases)
    years = apply(spark, text.extract_release_year, "string", cases)
    assert list(zip(titles, years)) == list(cases.values())


def test_parse_genres_preserves_order_duplicates_and_blanks(spark):
    genres = apply(spark, text.parse_genres, "string", ["A|Sci-Fi| a|A|", "", None])
    assert genres == [["a", "sci-fi", " a", "a", ""], [""], None]


def test_tokens_split_on_non_alphanumeric_characters(spark):
    tokens = apply(spark, text.tokens, "string", ["Ocean's ÉTÉ_2½", "?!", None])
    assert tokens == [["ocean", "s", "été", "2½"], [], []]


def test_epoch_seconds_are_utc_in_any_session_timezone(spark):
    seconds = [1451606400, 1520735400, 0, times.MAX_EPOCH_SECONDS, -1, 2**63 - 1, None]
    formatted = apply(
        spark,
        lambda s: times.format_timestamp(times.from_epoch_seconds(s)),
        "bigint",
        seconds,
    )
    assert formatted == [
        "2016-01-01 00:00:00",
        "2018-03-11 02:30:00",
        "1970-01-01 00:00:00",
        "9999-12-31 23:59:59",
        *[None] * 3,
    ]


def test_parse_timestamp_requires_valid_value_and_exact_format(spark):
    invalid = [
        "2019-02-29 00:00:00",
        "2019-01-01 24:00:00",
        "2019-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2019-01-01T00:00:00",
        "2019-01-01 00:00:00\n",
        "2019-01-01",
    ]
    parsed = apply(
        spark, times.parse_timestamp, "string", ["2018-03-11 02:30:00", *invalid]
    )
    assert parsed == [datetime(2018, 3, 11, 2, 30)] + [None] * len(invalid)


def test_is_valid_vector(spark):
    values = [
        [0.0, 0.0],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, NAN],
        [-INF, 1.0],
        [1.0, None],
        [],
        None,
    ]
    is_valid = apply(
        spark, lambda v: vectors.is_valid_vector(v, 2), "array<float>", values
    )
    assert is_valid == [True] + [False] * 7


def test_vector_text_is_parsed_in_token_order(spark):
    # The malformed strings are synthetic test data.
    texts = [
        "1|3.0 0|-25e-2",
        "0|1  1|2",
        "0|1,5 1|2",
        "0|nan 1|2",
        "0|1",
        "0|1 1|2\n",
        None,
    ]
    parsed = apply(spark, lambda t: vectors.parse_vector_text(t, 2), "string", texts)
    assert parsed == [[3.0, -0.25]] + [None] * 6
    assert apply(spark, vectors.format_vector_text, "array<float>", [[0.5, -2.0]]) == [
        "0|0.5 1|-2.0"
    ]


FLOATS = st.floats(width=32, allow_nan=False, allow_infinity=False)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(FLOATS, min_size=5, max_size=5), min_size=20, max_size=40))
def test_vector_text_round_trip_is_lossless(spark, values):
    def round_trip(vector):
        return vectors.parse_vector_text(vectors.format_vector_text(vector), 5)

    assert apply(spark, round_trip, "array<float>", values) == values


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_casts_types_fills_missing_columns_and_rejects_invalid_values(
    spark, ansi
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = session.createDataFrame([("7", "x"), (None, "y")], "id string, extra string")
    conformed_df = conform_to_schema(df, "absent DOUBLE, id BIGINT")
    assert conformed_df.dtypes == [("absent", "double"), ("id", "bigint")]
    assert conformed_df.collect() == [(None, 7), (None, None)]
    with pytest.raises(PySparkException, match="extra is not a bigint"):
        conform_to_schema(df, "extra BIGINT").collect()
