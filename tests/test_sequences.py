"""Order-dependent operators stay correct when one key spans many partitions."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from digzone.functions.times import month_ends, years_before
from digzone.operators.sequences import (
    as_of_join,
    with_preceding_max,
    sessionize,
    with_neighbours,
)
from tests.support.tables import assert_same_rows, rows


@pytest.fixture
def many_blocks(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "20",
        }
    )


def test_preceding_max_matches_window_function(spark, many_blocks):
    events = spark.range(2000).selectExpr(
        "if(id % 3 = 0, id % 50, 7) AS key",
        "id",
        "if(id % 211 = 0, hash(id), NULL) AS value",
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual = with_preceding_max(events, ["key"], ["id"], col("value"), "before")
    assert_same_rows(
        rows(actual), rows(events.withColumn("before", F.max("value").over(window)))
    )


def test_as_of_join_handles_ties_nulls_and_timestamp_skew(spark, many_blocks):
    rng = random.Random(2)
    lookups, history = (
        [
            (
                rng.choice([1, 1, 1, 2, key]),
                rng.choice([None, 5, 5, rng.randrange(12)]),
                n,
            )
            for n in range(300)
        ]
        for key in (3, None)
    )
    actual = as_of_join(
        spark.createDataFrame(lookups, "key int, at int, question int"),
        spark.createDataFrame(history, "key int, since int, answer int"),
        "key",
        "at",
        "since",
        "last",
    )

    def get_value_as_of(key: int, at: int | None) -> int | None:
        matches = [
            (s, n)
            for k, s, n in history
            if k == key and None not in (s, at) and s <= at
        ]
        return max(matches)[1] if matches else None

    assert dict(rows(actual.select("question", "last.answer"))) == {
        n: get_value_as_of(key, at) for key, at, n in lookups
    }


def test_gap_equal_to_timeout_continues_session(spark):
    start = datetime(1969, 12, 20)
    week = timedelta(days=7)
    timestamps = [
        start,
        start,
        start + week,
        start + 2 * week,
        start + 3 * week + timedelta(microseconds=1),
    ]
    events = spark.createDataFrame(
        [(1, ts) for ts in timestamps], "key int, at timestamp_ntz"
    )
    actual = sessionize(events, "key", "at", week, events_in_it=lit(True))
    assert sorted(rows(actual)) == [
        (1, start, timestamps[3], 4),
        (1, timestamps[4], timestamps[4], 1),
    ]


def test_calendar_years_and_month_ends():
    assert years_before(datetime(2024, 2, 29, 13), 5) == datetime(2019, 2, 28, 13)
    assert month_ends(date(2019, 12, 5), date(2020, 2, 1)) == [
        datetime(2019, 12, 31),
        datetime(2020, 1, 31),
        datetime(2020, 2, 29),
    ]


def test_neighbours_cross_partition_boundaries_for_hot_key(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids_by_key = {0: range(5), 1: range(5, 395), 2: range(395, 400)}
    df = spark.range(400).selectExpr("int(id >= 5) + int(id >= 395) AS key", "id")
    expected = [
        (
            key,
            n,
            n - ids[0] + 1,
            n - 1 if n - 1 in ids else None,
            n + 1 if n + 1 in ids else None,
        )
        for key, ids in ids_by_key.items()
        for n in ids
    ]
    assert_same_rows(rows(with_neighbours(df, ["key"], "id")), expected)
