"""Tests comparing the skew-resistant operators with the standard joins, windows and sorts they replace."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, explode, lag, lead, lit, spark_partition_id, when

from pannier.frames import create_small_df
from pannier.operators.lookup import lookup
from pannier.operators.percentiles import exact_percentiles
from pannier.operators.skew import find_hot_keys
from pannier.operators.timeline import KeyedTimelines, as_of_join, merge_intervals
from pannier.session import settings
from tests.support import bag, physical_plan

EVENT_SCHEMA = "id INT, key INT, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ, value INT"


def random_events(seed: int, count: int) -> list[tuple]:
    """Generate events at minute granularity around the Unix epoch to cover ties and negative timestamps."""
    rng, events = random.Random(seed), []
    for event_id in rng.sample(range(count), count):
        start = datetime(1970, 1, 1) + timedelta(minutes=rng.randint(-600, 600))
        end = start + timedelta(
            minutes=rng.choices([0, 1, 2, 90], [50, 30, 20, 0.3])[0]
        )
        events.append(
            (
                event_id,
                rng.choice([0, 0, 0, 1, rng.randint(2, 30)]),
                start,
                end,
                rng.choice([None, 1, 2]),
            )
        )
    return events


def max_partition_fraction(df) -> float:
    partition_sizes = bag(
        df.withColumn("task", spark_partition_id()).toArrow().select(["task"])
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def one_hot_key(spark, no_broadcasts):
    """Yield a DataFrame where half the rows share a key and timestamp, with AQE and auto-broadcast disabled."""
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        start_expr = (
            "TIMESTAMP_NTZ '2024-03-01 00:00:00' + make_dt_interval(0, 0, key) AS start"
        )
        yield spark.range(20_000).selectExpr(
            "id", "if(id % 2 = 0, 0, id) AS key", start_expr
        )


@pytest.fixture(params=[[], [0, 7, None]], ids=["no hot key", "hot keys"])
def census(request, spark):
    return spark.range(5000).select(
        explode(lit(request.param).cast("array<int>")).alias("key")
    )


def test_find_hot_keys_returns_only_frequent_keys(spark):
    keys_df = spark.range(100_000).selectExpr(
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id % 100 END AS key"
    )
    assert set(find_hot_keys(keys_df, "key")) == {None, -1}


def test_with_previous_and_with_next_match_lag_and_lead(spark, census):
    events_df = create_small_df(spark, random_events(1, 1500), EVENT_SCHEMA)
    timelines = KeyedTimelines.of(events_df, ["key"], ["start", "id"], census)
    result_df = (
        timelines.with_previous("before", col("value"))
        .with_next("after", col("id"))
        .rows()
    )
    window = Window.partitionBy("key").orderBy("start", "id")
    assert bag(result_df) == bag(
        events_df.select("*", lag("value").over(window), lead("id").over(window))
    )


@pytest.mark.parametrize(
    "gap", [timedelta(0), timedelta(minutes=2), timedelta(minutes=40)]
)
def test_merge_intervals_matches_sweep_line_reference(spark, census, gap):
    events, expected = random_events(2, 800), []
    for event_id, key, start, end, _ in sorted(
        events, key=lambda event: (event[1], event[2], event[0])
    ):
        if expected and expected[-1][0] == key and start <= expected[-1][3] + gap:
            expected[-1][3:] = max(expected[-1][3], end), expected[-1][4] + 1
        else:
            expected.append([key, event_id, start, end, 1])
    events_df = create_small_df(spark, events, EVENT_SCHEMA).withColumn("parts", lit(1))
    intervals = KeyedTimelines.of(events_df, ["key"], ["start", "id"], census)
    assert bag(merge_intervals(intervals, "end", ["parts"], gap)) == bag(expected)


def test_as_of_join_matches_brute_force_search(spark, census):
    events = [
        (key or None if row_id % 9 == 0 else key, start)
        for row_id, key, start, _, _ in random_events(3, 700)
    ]
    changes = [
        (key, start, row_id, value)
        for row_id, key, start, _, value in random_events(4, 300)
    ] * 2
    changes.append((None, datetime(1960, 1, 1), -1, 1))

    joined_df = as_of_join(
        create_small_df(spark, events, "key INT, time TIMESTAMP_NTZ"),
        create_small_df(
            spark, changes, "key INT, since TIMESTAMP_NTZ, id INT, value INT"
        ),
        key="key",
        event_time="time",
        order=["since", "id"],
        name="change",
        census=census,
    )

    def get_change_as_of(key, time):
        return max(
            (
                c[1:]
                for c in changes
                if key is not None and c[0] == key and c[1] <= time
            ),
            default=None,
        )

    assert bag(joined_df) == bag(
        [(key, time, get_change_as_of(key, time)) for key, time in events]
    )


def test_exact_percentiles_match_nearest_rank_reference(spark):
    rng = random.Random(5)
    groups = {
        None: [rng.lognormvariate(6, 1) for _ in range(3000)],
        1: [rng.choice([-2.5, -1.0, 0.0, 3.0]) for _ in range(100)],
        2: [1e6 + n / 1e6 for n in range(101)],
        3: [7.0],
        4: [1e-9, 1e18],
    }
    percentiles = (1, 50, 90, 99, 100)
    df = create_small_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key INT, x DOUBLE",
    )
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles
            ),
        )
        for key, values in groups.items()
    ]
    assert bag(exact_percentiles(df, "key", "x", percentiles)) == bag(expected)


def test_lookup_broadcasts_small_dimension_table(spark):
    assert "BroadcastHashJoin" in physical_plan(
        lookup(spark.range(10**9), spark.range(10), "id")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_on_large_dimension_table_spreads_hot_keys_across_partitions(
    spark, one_hot_key, how, hot_key
):
    fact_df = one_hot_key.withColumn(
        "key", when(col("key") == 0, hot_key).otherwise(col("key"))
    )
    dimension_df = spark.range(15_000).selectExpr("id AS key", "-id AS attribute")
    joined_df = lookup(fact_df, dimension_df, "key", how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert bag(joined_df) == bag(fact_df.join(dimension_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.35


def test_hot_key_timeline_is_split_across_partitions(one_hot_key):
    changes_df = one_hot_key.selectExpr("key", "start AS since", "id AS change_id")
    timelines = KeyedTimelines.of(
        one_hot_key, ["key"], ["start", "id"], census=one_hot_key
    )
    joined_df = as_of_join(
        one_hot_key, changes_df, "key", "start", ["since"], "change", census=one_hot_key
    )
    assert (
        max_partition_fraction(timelines.with_previous("before", col("id")).rows())
        < 0.3
    )
    assert max_partition_fraction(joined_df) < 0.3
