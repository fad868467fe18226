from datetime import date

import pytest
from pyspark.sql import functions as F

from reelwright.functions.dates import period_number, seconds_between, strict_date
from reelwright.functions.lists import (
    distinct_ids,
    distinct_names,
    join_names,
    split_names,
)
from reelwright.functions.numbers import (
    correlation,
    known_millions,
    money_total,
    parse_number,
)
from reelwright.functions.text import real_text, words
from tests.support import apply_column_function


def check(spark, column_fn, cases: list[tuple], data_type: str = "string"):
    assert apply_column_function(
        spark, column_fn, [value for value, _ in cases], data_type
    ) == [expected for _, expected in cases]


def test_strict_date_parses_only_valid_iso_dates(spark):
    invalid_inputs = [
        "2019-02-29",
        "2020-13-45",
        "2020-1-5",
        " 2020-01-05",
        "2020-01-05\n",
        "2020-01-05T10",
        "",
        None,
    ]
    check(
        spark,
        strict_date,
        [("2020-02-29", date(2020, 2, 29)), *((text, None) for text in invalid_inputs)],
    )


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    valid_cases = [(" 1.2e6 ", 1_200_000.0), ("+5", 5.0), ("-.5", -0.5), ("7.", 7.0)]
    invalid_inputs = [
        "1,000",
        "$5",
        "abc",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1e999",
        "\t5",
        "",
        None,
    ]
    check(
        spark, parse_number, [*valid_cases, *((text, None) for text in invalid_inputs)]
    )


def test_known_millions_rounds_half_up_and_nullifies_only_zero(spark):
    cases = [
        (17_044_150, 17.0442),
        (9_999_950, 10.0),
        (-250, -0.0003),
        (30, 0.0),
        (0, None),
        (None, None),
    ]
    check(spark, known_millions, cases, "long")


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_total_is_exact_regardless_of_partitioning(spark, partitions):
    amounts_df = spark.range(0, 1000, 1, partitions).select(F.lit(0.1).alias("amount"))
    assert amounts_df.agg(money_total("amount")).first()[0] == 100.0


def test_placeholders_become_null_and_other_text_stays_untrimmed(spark):
    valid_texts = ["\t", " kept ", "no data\n", "no data yet"]
    placeholders = ["  No Tagline ", "NO OVERVIEW", "no data", "", "  ", None]
    check(
        spark,
        real_text,
        [
            *((text, text) for text in valid_texts),
            *((text, None) for text in placeholders),
        ],
    )


def test_words_tokenizes_unicode_and_long_text(spark):
    check(
        spark,
        words,
        [
            ("Ünï,\tдва 3!", ["ünï", "два", "3"]),
            ("a " * 30_000 + "end", ["a"] * 30_000 + ["end"]),
        ],
    )


def test_join_names_treats_nulls_as_empty_unless_skipped(spark):
    name_lists = [["A", None, "B"], [None], [], None]
    assert apply_column_function(spark, join_names, name_lists, "array<string>") == [
        "A||B",
        "",
        None,
        None,
    ]
    joined_without_nulls = apply_column_function(
        spark,
        lambda names: join_names(names, skip_nulls=True),
        name_lists,
        "array<string>",
    )
    assert joined_without_nulls == ["A|B", "", None, None]


def test_splitting_trims_spaces_and_drops_blanks(spark):
    check(
        spark,
        split_names,
        [(" A | |B||A ", ["A", "B", "A"]), ("\tA", ["\tA"]), ("", []), (None, [])],
    )
    check(spark, distinct_names, [(" A |a|A", ["A", "a"])])


def test_distinct_ids_drops_nulls_and_duplicates(spark):
    check(spark, distinct_ids, [([3, None, 3, 0], [3, 0]), (None, [])], "array<long>")


def test_durations_are_exact_and_periods_round_down(spark):
    timestamps = [
        "1969-12-31 23:59:59.5",
        "1970-01-01 00:00:59.999999",
        "1970-01-01 00:01:00",
    ]
    assert apply_column_function(
        spark, lambda text: period_number(text.cast("timestamp_ntz"), 60), timestamps
    ) == [-1, 0, 1]
    start = F.lit(timestamps[1]).cast("timestamp_ntz")
    assert (
        str(
            apply_column_function(
                spark,
                lambda text: seconds_between(start, text.cast("timestamp_ntz")),
                timestamps,
            )[2]
        )
        == "0.000001"
    )


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(10).select(
        "id", F.lit(0.1).alias("constant"), (-2 * F.col("id")).alias("opposite")
    )
    constant_corr, negative_corr = df.agg(
        correlation("id", "constant"), correlation("id", "opposite")
    ).first()
    assert constant_corr is None
    assert negative_corr == pytest.approx(-1)
