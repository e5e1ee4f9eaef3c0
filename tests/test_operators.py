"""Tests that compare the generic operators with pure Python implementations on skewed data."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from spokeline.operators.gaps import find_missing_ranges
from spokeline.operators.levels import compute_daily_levels
from spokeline.operators.ordered import (
    WINDOW_LIMIT_SETTING,
    group_sum,
    max_before,
    previous,
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from spokeline.operators.quantiles import exact_percentiles
from spokeline.session import settings
from tests.helpers import to_multiset, create_df


def generate_skewed_rows(num_rows, generate_value):
    """Return random values grouped by key, with about 60% under the key 'hot'."""
    rng, groups = random.Random(11), defaultdict(list)
    for _ in range(num_rows):
        groups[rng.choice(["hot"] * 6 + list("abyz"))].append(generate_value(rng))
    return groups


@pytest.mark.parametrize(
    "window_limit", [1000, 100, 1], ids=["none_sliced", "hot_sliced", "all_sliced"]
)
def test_running_aggregates_span_slice_boundaries(spark, window_limit):
    groups = generate_skewed_rows(
        400, lambda rng: rng.choice([None, rng.randrange(-50, 1000)])
    )
    rows = [
        (group, position, value)
        for group, values in groups.items()
        for position, value in enumerate(values)
    ]
    expected = []
    for group, position, value in rows:
        preceding = [v for v in groups[group][:position] if v is not None]
        previous_value = groups[group][position - 1] if position else None
        total = sum(v or 0 for v in groups[group])
        expected.append(
            (
                group,
                position,
                value,
                sum(preceding),
                total,
                max(preceding, default=None),
                previous_value,
            )
        )
    aggregates = {
        "sum": sum_before("v"),
        "total": group_sum("v"),
        "max": max_before("v"),
        "last": previous("v"),
    }
    reversed_df = create_df(spark, rows[::-1], "g STRING, p INT, v INT")
    with settings(
        spark,
        {WINDOW_LIMIT_SETTING: str(window_limit), "spark.sql.shuffle.partitions": "7"},
    ):
        assert to_multiset(
            with_running_aggregates(reversed_df, ["g"], ["p"], **aggregates)
        ) == to_multiset(expected)


def test_row_numbers_are_consecutive_per_group_and_globally(spark, either_size):
    groups = generate_skewed_rows(300, random.Random.random)
    df = create_df(
        spark,
        [(group, value) for group, values in groups.items() for value in values],
        "g STRING, v DOUBLE",
    )
    expected = [
        (g, v, n)
        for g, values in groups.items()
        for n, v in enumerate(sorted(values, reverse=True), 1)
    ]
    assert to_multiset(with_row_number(df, "n", [F.desc("v")], ["g"])) == to_multiset(
        expected
    )
    assert [
        row.n for row in with_row_number(df, "n", ["v"]).orderBy("v").collect()
    ] == list(range(1, 301))


def test_exact_percentiles_use_nearest_rank(spark, either_size):
    groups = generate_skewed_rows(500, lambda rng: rng.randrange(40)) | {
        "one": [3],
        "hundred": list(range(100)),
    }
    df = create_df(
        spark,
        [(group, value) for group, values in groups.items() for value in values],
        "g STRING, v INT",
    )
    expected = [
        (
            group,
            len(values),
            *[sorted(values)[(p * len(values) + 99) // 100 - 1] for p in (7, 50, 100)],
        )
        for group, values in groups.items()
    ]
    assert to_multiset(
        exact_percentiles(df, ["g"], "v", low=7, median=50, top=100)
    ) == to_multiset(expected)


def test_finds_missing_ranges_within_and_across_bitmap_words(spark, either_size):
    groups = generate_skewed_rows(900, lambda rng: rng.randrange(-100, 400))
    groups |= {
        "whole": list(range(200)),
        "edges": [0, 63, 64, 127, 129, 10**18 - 1],
        "single": [5],
    }
    df = create_df(
        spark,
        [(group, value) for group, values in groups.items() for value in values],
        "g STRING, n BIGINT",
    )
    expected = [
        (group, low + 1, high - 1, high - low - 1)
        for group, values in groups.items()
        for low, high in pairwise(sorted(values))
        if high - low > 1
    ]
    assert to_multiset(find_missing_ranges(df, ["g"], F.col("n"))) == to_multiset(
        expected
    )


def test_daily_levels_combine_deltas_with_same_timestamp(spark):
    start = datetime(1969, 12, 31)
    groups = generate_skewed_rows(
        900,
        lambda rng: (
            start + timedelta(minutes=5 * rng.randrange(500)),
            rng.choice([1, -1]),
        ),
    )
    rows = [(group, *change) for group, changes in groups.items() for change in changes]
    daily_deltas = defaultdict(lambda: defaultdict(int))
    for group, timestamp, delta in sorted(rows):
        daily_deltas[group, str(timestamp.date())][timestamp] += delta
    expected = []
    for group_and_date, net_deltas in daily_deltas.items():
        levels = list(accumulate(net_deltas.values()))
        expected.append(
            (
                *group_and_date,
                min(levels),
                max(levels),
                list(net_deltas)[levels.index(max(levels))],
            )
        )
    result_df = compute_daily_levels(
        create_df(spark, rows, "g STRING, time TIMESTAMP, step INT"), ["g"]
    )
    assert to_multiset(
        result_df.select("g", "date", "lowest", "highest", "highest_at")
    ) == to_multiset(expected)
