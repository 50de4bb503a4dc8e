"""Test the generic operators against Python reference implementations on skewed data."""

import random
from datetime import timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from reelstrata.operators import keys, periods, ranks, running
from reelstrata.session import configured
from tests.helpers import (
    LARGE_SCALE_CONFIG,
    at,
    make_df,
    collect_rows,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture
def skewed():
    """Return (key, step, value) rows with one hot key, unique steps and many tied values."""
    rng = random.Random(5)
    key_pool = ["hot"] * 80 + [f"k{number}" for number in range(40)]
    steps = rng.sample(range(5000), 1200)
    return [
        (rng.choice(key_pool), step, int(rng.paretovariate(0.7)) - 1) for step in steps
    ]


def group_by_key(rows):
    return {
        key: list(group) for key, group in groupby(sorted(rows), lambda row: row[0])
    }


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_deduplicate_is_independent_of_partitioning(spark, n_partitions):
    rows = [
        ("a", None, 1),
        ("a", "z", None),
        ("a", "z", 3),
        ("a", "é", 0),
        ("b", None, None),
    ]
    df = make_df(spark, "key string, text string, n int", rows * 2).repartition(
        n_partitions
    )
    assert collect_sorted_rows(keys.deduplicate(df, "key")) == [
        ("a", "z", 3),
        ("b", None, None),
    ]


def test_running_totals_and_lag_values_span_hot_key_blocks(spark, skewed):
    df = make_df(spark, "key string, step int, value int", skewed)
    blocked_df = running.with_range_blocks(df, ["key", "step"])
    max_block_size = (
        blocked_df.groupBy("key", "block").count().agg(F.max("count")).first()[0]
    )
    assert max_block_size < len(group_by_key(skewed)["hot"]) / 3

    result = running.with_preceding(
        blocked_df, ["key"], ["step"], {"v": col("value")}, ["step"]
    )
    expected = []
    for key, rows in group_by_key(skewed).items():
        _, steps, values = zip(*rows)
        for index, (previous, step) in enumerate(zip([None, *steps], steps)):
            expected.append((key, step, sum(values[:index]), sum(values), previous))
    assert (
        collect_sorted_rows(
            result.select("key", "step", "v_before", "v_total", "previous.step")
        )
        == expected
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, skewed):
    df = make_df(spark, "key string, step int, value int", skewed)
    result = running.with_global_row_number(df, ["key", "step"], "position")
    assert result.select(spark_partition_id()).distinct().count() > 4
    assert collect_rows(result) == [
        (*row, n) for n, row in enumerate(sorted(skewed), start=1)
    ]


def test_exact_percentiles_are_observed_values(spark, skewed):
    df = make_df(spark, "key string, step int, value int", [*skewed, ("hot", -1, None)])
    expected = [
        (
            key,
            pct,
            sorted(row[2] for row in rows)[-(-pct * len(rows) // 100) - 1],
            len(rows),
        )
        for key, rows in group_by_key(skewed).items()
        for pct in (1, 50, 90, 100)
    ]
    assert (
        collect_sorted_rows(
            ranks.exact_percentiles(df, ["key"], "value", [1, 50, 90, 100])
        )
        == expected
    )


def test_concentration_matches_pairwise_gini_and_top_share(spark, skewed):
    df = make_df(spark, "key string, step int, value int", [*skewed, ("nothing", 0, 0)])
    result = {
        row.key: row for row in ranks.concentration(df, ["key"], "value", 1).collect()
    }
    values = np.sort([row[2] for row in group_by_key(skewed)["hot"]])
    gini = np.abs(values[:, None] - values).sum() / (2 * len(values) * values.sum())
    assert result["hot"].gini == pytest.approx(gini)
    top_values = values[-len(values) // 100 :]
    assert result["hot"].top_share == pytest.approx(top_values.sum() / values.sum())
    assert tuple(result["nothing"]) == ("nothing", 1, 0, None, None)


def test_rank_correlation_uses_average_ranks_for_ties(spark, skewed):
    rows = [(key, step // 500 + min(value, 3), value) for key, step, value in skewed]
    counts = ranks.value_counts(
        make_df(spark, "key string, x int, y int", rows), ["key"], "x", "y"
    )
    result = {
        row.key: row
        for row in ranks.rank_correlation(counts, ["key"], "x", "y").collect()
    }
    expected = pd.DataFrame(group_by_key(rows)["hot"])[[1, 2]].rank().corr().iloc[0, 1]
    assert result["hot"].spearman_r == round(expected, 3)


@pytest.mark.parametrize("block_minutes", [1, 45, 10**6])
def test_validity_periods_are_independent_of_block_duration(
    spark, skewed, block_minutes
):
    events = [
        (key, at(minutes=step), min(value, 1), step) for key, step, value in skewed
    ]
    expected = []
    for key, rows in group_by_key(events).items():
        runs = [list(run) for _, run in groupby(rows, lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, r[0][1], end, r[0][2], len(r), r[-1][3])
            for r, end in zip(runs, end_times)
        ]
    df = make_df(spark, "key string, time timestamp, value int, step int", events)
    block_duration = timedelta(minutes=block_minutes)
    result = periods.build_validity_periods(
        df, "key", "time", "value", ["step"], block_duration
    )
    assert collect_sorted_rows(result) == expected


def test_change_detection_is_null_safe(spark):
    schema = "key int, a string, b int"
    old_df = make_df(
        spark, schema, [(1, None, None), (2, "x", None), (3, None, None), (5, "x", 1)]
    )
    upserts = [(1, None, None), (2, "X", 0), (4, None, None), (5, "x", None)]
    changes = [(*row, True) for row in upserts] + [
        (3, None, None, False),
        (6, "never there", 0, False),
    ]
    changes = make_df(spark, f"{schema}, stays boolean", changes)
    assert collect_sorted_rows(
        periods.detect_row_changes(old_df, changes, "key", "stays")
    ) == [
        (2, "changed", "a,b"),
        (3, "removed", None),
        (4, "added", None),
        (5, "changed", "b"),
    ]
