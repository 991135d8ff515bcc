import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from gutlake.operators import features, filters, joins
from gutlake.operators.graph import connected_components
from gutlake.operators.ranking import (
    ROWS_PER_WINDOW,
    median_from_ranks,
    with_row_number,
    compute_value_ranks,
)
from tests.helpers import executed_plan, settings, sorted_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def max_partition_share(df) -> float:
    sizes = Counter(
        row[-1] for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sum(sizes.values())


@pytest.mark.parametrize("size", [300, 2 * ROWS_PER_WINDOW])
def test_row_number_is_exact_and_splits_oversized_group_across_partitions(spark, size):
    rows = [
        ("hot" if n % 10 else [None, "a", "z"][n % 3], f"m{n}") for n in range(size)
    ]
    df = spark.createDataFrame(rows, "g string, member string")
    groups = {
        g: sorted(m for key, m in rows if key == g) for g in ("hot", None, "a", "z")
    }

    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        result = with_row_number(df, ["g"], ["member"])
        assert (max_partition_share(result) < 0.5) == (size > ROWS_PER_WINDOW)
        assert set(sorted_tuples(result, "g", "member", "Position", "Total")) == {
            (g, member, position, len(members))
            for g, members in groups.items()
            for position, member in enumerate(members, start=1)
        }


def test_medians_are_exact_for_odd_even_and_tied_groups(spark):
    rng = random.Random(0)
    groups = {
        size: [float(rng.randrange(size)) for _ in range(size)] for size in range(1, 40)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    ranks = compute_value_ranks(
        spark.createDataFrame(rows, "g int, v double"), ["g"], "v"
    )
    medians = dict(ranks.groupBy("g").agg(median_from_ranks("v")).collect())
    assert medians == {
        size: statistics.median(values) for size, values in groups.items()
    }


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_salted_join_matches_null_safe_join_and_splits_hot_key(
    spark, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    left_df = spark.range(2000).selectExpr("if(id % 10 = 0, id, NULL) AS key", "id")
    right_rows = [(None, "a"), (None, "b"), (10, "c"), (5, "d")]
    right_df = spark.createDataFrame(right_rows, "key long, name string")
    expected = left_df.join(right_df, left_df.key.eqNullSafe(right_df.key), how).select(
        "id", "name"
    )

    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = joins.salted_join(left_df, right_df, ["key"], how, hot_key_rows=100)
        assert sorted_tuples(joined_df, "id", "name") == sorted_tuples(expected)
        assert max_partition_share(joined_df) < 0.5
        assert sorted_tuples(
            joins.salted_join(left_df, right_df, ["key"], how), "id", "name"
        ) == sorted_tuples(expected)


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    left_df = spark.range(2000, numPartitions=16).selectExpr(
        "if(id < 10, id, -1) AS key"
    )
    right_df = spark.createDataFrame(
        [(-1, "hot"), (5, "rare")], "key long, name string"
    )

    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = joins.salted_join(left_df, right_df, ["key"], hot_key_rows=100)
        assert Counter(sorted_tuples(joined_df)) == {(-1, "hot"): 1990, (5, "rare"): 1}
        assert max_partition_share(joined_df) < 0.5


def test_group_totals_split_skewed_group_across_partitions(spark):
    df = spark.range(20_000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, id, -1) AS key", "id"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | low_skew_thresholds):
        totals_df = joins.with_group_totals(df, ["key"], expr("count(*) AS size"))
        assert max_partition_share(totals_df) < 0.5
        assert Counter(sorted_tuples(totals_df, "size")) == {
            (1,): 2000,
            (18_000,): 18_000,
        }


@pytest.mark.parametrize(
    ("payload", "broadcast"),
    [
        ("repeat('x', 10)", True),
        ("repeat('x', 1000)", False),
        ("sequence(1, 1000)", False),
    ],
)
def test_broadcasts_only_below_size_threshold(spark, monkeypatch, payload, broadcast):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5000)
    right_df = spark.range(10).withColumn("payload", expr(payload))
    with settings(spark, NO_BROADCAST):
        joined_df = spark.range(100).join(joins.broadcast_if_small(right_df), "id")
        assert len(joined_df.collect()) == 10
        assert ("Broadcast" in executed_plan(joined_df)) == broadcast


@pytest.mark.parametrize("limit", [1, 100])
def test_filter_by_keys_returns_same_rows_via_predicate_or_join(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(filters, "LISTED_KEYS", limit)
    keys = ["", "${env:HOME}", "it's\\", "Ünï"]
    df, keys_df = (
        spark.createDataFrame([(key,) for key in (*keys, None, extra)], "key string")
        for extra in ("other", "")
    )
    assert sorted_tuples(filters.filter_by_keys(df, keys_df)) == [
        (key,) for key in keys
    ]


@pytest.mark.parametrize("values", [set(), {None}, {"a"}, {"a", None}])
def test_null_safe_isin_matches_listed_values_including_null(spark, values):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    assert {
        row.key for row in df.filter(filters.null_safe_isin("key", values)).collect()
    } == values


@pytest.mark.parametrize(
    ("values", "passed"),
    [
        ({f"A{number}" for number in range(1200, 1400)}, ["A1200C", "A1399C"]),
        ({"B%_\\", None}, ["B%_\\C"]),
        ({"Ü"}, ["A1200C", "A1399C", "A1400C", "B%_\\C", "ÜC"]),
        (set(), []),
    ],
)
def test_prefix_filter_has_no_false_negatives(spark, values, passed):
    keys = ["A1200C", "A1399C", "A1400C", "B%_\\C", "ÜC", None]
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    assert sorted_tuples(df.filter(filters.may_start_with("key", values))) == [
        (key,) for key in passed
    ]


@pytest.mark.parametrize("edges_per_task", [5, 1000])
def test_connected_components_of_chain_star_pair_and_self_loop(spark, edges_per_task):
    chain = [f"c{n:03d}" for n in random.Random(0).sample(range(150), 150)]
    star = [f"s{n:02d}" for n in range(40)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        ("y", "x"),
        ("z", "z"),
    ]

    components = connected_components(spark.createDataFrame(edges), edges_per_task)

    groups = (chain, star, ["x", "y"], ["z"])
    assert sorted_tuples(components) == sorted(
        (node, min(group)) for group in groups for node in group
    )


def test_sum_statistics_combines_partitions_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(features, "BYTES_PER_REDUCER", 1)
    count, power_sums = features.sum_statistics(
        spark.range(100, numPartitions=9),
        lambda batch: (
            batch.num_rows,
            (batch["id"].to_numpy()[:, None] ** [1, 2]).sum(axis=0),
        ),
        (),
        (2,),
    )
    assert (count, power_sums.tolist()) == (100, [4950, 328350])
