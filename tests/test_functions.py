"""Tests for string parsing, binning, exact rounding and aggregate functions."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from reelstrata import DEFAULTS
from reelstrata.functions import parsing, statistics
from reelstrata.functions.ranges import Bands, Bounds, decade_of
from reelstrata.session import configured
from tests.helpers import NA, at, make_df, collect_rows


def assert_maps(spark, data_type, column_fn, expected):
    df = make_df(spark, f"x {data_type}", [(value,) for value in expected])
    assert dict(collect_rows(df.select("x", column_fn(col("x"))))) == expected


def test_read_integer_accepts_only_signed_ascii_digits_within_32_bits(spark):
    valid = {"7": 7, " -07 ": -7, "+2147483647": 2**31 - 1, "0" * 30 + "5": 5}
    invalid = [
        None,
        NA,
        "",
        "12.5",
        "1e2",
        "2147483648",
        "\t5",
        "5\n",
        "1 000",
        "٥",
        "5L",
    ]
    assert_maps(spark, "string", parsing.read_integer, valid | dict.fromkeys(invalid))


def test_read_decimal_accepts_only_decimal_and_scientific_notation(spark):
    valid = {"7": 7.0, "7.": 7.0, ".5": 0.5, "1e1": 10.0, " +7.25E-1 ": 0.725}
    invalid = [None, NA, "", ".", "7,5", "NaN", "Infinity", "7d", "0x1p2", "1e"]
    assert_maps(spark, "string", parsing.read_decimal, valid | dict.fromkeys(invalid))


def test_strict_parsing_allows_missing_values_and_raises_on_malformed_values(spark):
    def parse_strict(text):
        return parsing.read_integer(text, strict=True)

    assert_maps(spark, "string", parse_strict, {"5": 5, NA: None, None: None})
    with pytest.raises(SparkRuntimeException, match="cannot read '19xx'"):
        make_df(spark, "x string", [("19xx",)]).select(parse_strict(col("x"))).collect()


def test_list_items_deduplicates_without_normalising(spark):
    expected = {
        "a,,b,": ["a", "", "b"],
        "a, a,a": ["a", " a"],
        f"a,{NA}": ["a", NA],
        "": [""],
    }
    assert_maps(spark, "string", parsing.list_items, expected | {NA: None})


def test_band_lower_bounds_are_inclusive(spark):
    expected = {
        59: "< 60 min",
        60: "60–89 min",
        149: "120–149 min",
        150: "150+ min",
        None: None,
    }
    assert_maps(spark, "int", DEFAULTS.runtime_bands.label, expected)


@pytest.mark.parametrize("edges, labels", [((1,), ("a",)), ((2, 1), ("a", "b", "c"))])
def test_bands_reject_invalid_edges_or_labels(edges, labels):
    with pytest.raises(ValueError):
        Bands(edges, labels)


def test_bounds_checks_return_false_for_null(spark):
    assert_maps(
        spark, "int", Bounds(1, 2).contain, {0: False, 1: True, 2: True, None: False}
    )
    assert_maps(
        spark, "int", Bounds(1, 2).exclude, {0: True, 2: False, 3: True, None: False}
    )


def test_years_round_down_to_decade(spark):
    assert_maps(spark, "int", decade_of, {1999: 1990, 2000: 2000, None: None})


def test_rounded_mean_matches_decimal_half_up_rounding(spark):
    rng = random.Random(1)
    groups = [
        [Decimal(rng.randint(-100, 100)) / 10 for _ in range(4)] for _ in range(300)
    ]
    rows = [(key, float(value)) for key, group in enumerate(groups) for value in group]
    means = (
        make_df(spark, "key int, x double", rows)
        .groupBy("key")
        .agg(statistics.rounded_mean(col("x")))
    )
    assert dict(collect_rows(means)) == {
        key: float((sum(group) / 4).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for key, group in enumerate(groups)
    }


def test_mean_just_below_midpoint_rounds_down_for_a_trillion_rows(spark):
    def compute_mean(total):
        return statistics.rounded_ratio(
            total.cast(statistics.EXACT_SUM_TYPE), lit(10**12)
        )

    assert_maps(
        spark, "string", compute_mean, {"8074999999999.9": 8.07, "8075000000000": 8.08}
    )


def test_rounded_mean_uses_full_rating_precision(spark):
    rows = [(0, 8.0749999999999), (1, 0.12499999999999999), (2, 8.075)]
    ratings = make_df(spark, "key int, x double", rows)
    means = ratings.groupBy("key").agg(statistics.rounded_mean(col("x")))
    assert dict(collect_rows(means)) == {0: 8.07, 1: 0.12, 2: 8.08}


@pytest.mark.parametrize(
    "points, expected",
    [
        ([(1, 1), (2, 2), (3, 3), (None, 9)], 1.0),
        ([(0.1, y) for y in range(50)] + [(5, None)], None),
        ([(1, 1)], None),
        ([], None),
    ],
)
def test_pearson_skips_null_pairs_and_requires_nonzero_variance(
    spark, points, expected
):
    df = make_df(spark, "x double, y double", points).repartition(7)
    assert df.agg(statistics.pearson(col("x"), col("y"))).first()[0] == expected


def test_set_fingerprint_distinguishes_sets_and_ignores_order(spark):
    sets = {1: ["a", "b"], 2: ["b", "a"], 3: ["a"], 4: ["a", "b", ""], 5: ["ab"]}
    df = make_df(
        spark, "key int, item string", [(k, item) for k in sets for item in sets[k]]
    )
    fingerprints = dict(
        df.groupBy("key").agg(statistics.set_fingerprint(col("item"))).collect()
    )
    assert fingerprints[1] == fingerprints[2]
    assert len(set(fingerprints.values())) == 4
