"""Tests that compare the generic operators with brute-force implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from attrsync.operators.batching import assign_batches
from attrsync.operators.components import connected_components
from attrsync.operators.joins import as_of_join, matching, not_matching
from attrsync.operators.rowsets import (
    flag_presence_by_table,
    drop_non_unique_rows,
    upsert,
)
from attrsync.operators.sequences import exact_median, scan
from attrsync.operators.sketches import MembershipFilter, find_frequent_values
from tests.support import to_multiset, make_df, values

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)
keyed_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "", None]), st.sampled_from([1, 2, None])),
    max_size=8,
)
KEYED_SCHEMA = "key string, value int"


@pytest.mark.parametrize(
    ("total", "limit", "sizes"),
    [
        (0, 1000, []),
        (1000, 1000, [1000]),
        (1001, 1000, [501, 500]),
        (1999, 1000, [1000, 999]),
        (2000, 1000, [667, 667, 666]),
        (3000, 1000, [750] * 4),
        (3, 1, [1, 1, 1]),
    ],
)
def test_batches_are_contiguous_and_balanced(spark, configured, total, limit, sizes):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assignments = [
        (batch_id, position, size)
        for batch_id, size in enumerate(sizes)
        for position in range(size)
    ]
    batched_df = assign_batches(spark.range(total).repartition(5), "id", limit)
    assert to_multiset(batched_df) == to_multiset(
        [(key, *assignment) for key, assignment in enumerate(assignments)]
    )


def test_groups_are_batched_separately_across_partitions(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    group_sizes = {"a": 3, "b": 95, "c": 10, "d": 21}
    df = make_df(
        spark,
        "brand string, key int",
        [(brand, key) for brand, n in group_sizes.items() for key in range(n)],
    )
    expected = [
        (brand, key, batch_id)
        for brand, n in group_sizes.items()
        for batch_id, keys in enumerate(
            np.array_split(np.arange(n), 1 if n <= 10 else n // 10 + 1)
        )
        for key in keys
    ]
    assert to_multiset(
        assign_batches(df, "key", 10, within="brand").select("brand", "key", "batch_id")
    ) == to_multiset(expected)


def test_null_join_keys_match_only_when_enabled_and_never_match_empty_strings(spark):
    left_df = make_df(spark, KEYED_SCHEMA, [("a", 1), ("", 2), (None, 3)])
    right_df = make_df(spark, KEYED_SCHEMA, [("a", 0), ("a", 0), (None, 0)])
    assert values(matching(left_df, right_df, ["key"]), "value") == [1]
    assert values(matching(left_df, right_df, ["key"], nulls_match=True), "value") == [
        1,
        3,
    ]
    assert values(not_matching(left_df, right_df, ["key"]), "value") == [2, 3]


@few_examples
@given(keyed_rows, keyed_rows)
@example(
    [(None, 1), ("a", None), ("a", None), ("", 1)], [(None, 2), ("b", 1), ("b", 1)]
)
def test_multiset_operations_match_brute_force(spark, left, right):
    target_df = make_df(spark, KEYED_SCHEMA, left)
    source_df = make_df(spark, KEYED_SCHEMA, right).select("value", "key")
    merged_df = upsert(target_df, source_df, ["key"])
    expected = to_multiset(
        [row for row in left if row[0] not in {key for key, _ in right}] + right
    )
    assert (
        to_multiset(merged_df)
        == to_multiset(upsert(merged_df, source_df, ["key"]))
        == expected
    )
    assert to_multiset(drop_non_unique_rows(target_df)) == to_multiset(
        [row for row in left if left.count(row) == 1]
    )
    expected_flags = [(*row, row in left, row in right) for row in {*left, *right}]
    assert to_multiset(
        flag_presence_by_table(["key", "value"], left=target_df, right=source_df)
    ) == to_multiset(expected_flags)


@pytest.mark.parametrize("cell_width", [1, 7, 1000])
def test_scan_matches_window_functions_for_any_bucket_width(spark, cell_width):
    rng = random.Random(1)
    key_positions = {
        (rng.choice("aaaab") if n % 20 else None, rng.randrange(-40, 90))
        for n in range(150)
    }
    data = [
        (key, position, rng.choice([None, "x", "y"]), rng.randrange(-3, 4))
        for key, position in key_positions
    ]
    data = make_df(spark, "key string, at int, label string, step int", data)
    window = Window.partitionBy("key").orderBy("at")
    expected_df = data.select(
        "*",
        *(
            expr.over(window)
            for expr in (F.lag("label"), F.lead("label"), F.sum("step"))
        ),
    )
    bucket = F.floor(data.at / cell_width)
    assert to_multiset(
        scan(
            data,
            ["key"],
            "at",
            bucket,
            previous=["label"],
            following=["label"],
            totals=["step"],
        )
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("cell_width", [1, 10, 10_000])
def test_median_is_exact(spark, cell_width):
    rng = random.Random(2)
    df = make_df(
        spark,
        "key int, value int",
        [(n, rng.randrange(-20, 40)) for n in range(30) for _ in range(n)],
    )
    assert to_multiset(exact_median(df, ["key"], "value", cell_width)) == to_multiset(
        df.groupBy("key").agg(F.median("value"))
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_record(spark, forward):
    rng = random.Random(3)
    history = sorted({(rng.choice("ab"), rng.randrange(10, 200)) for _ in range(16)})
    probes = [(key, hour) for key in ("a", "b", "c", None) for hour in range(210)]

    def make_timestamped_df(rows, time_col):
        return make_df(spark, f"key string, {time_col}_hour int", rows).withColumn(
            time_col, F.timestamp_seconds(F.col(f"{time_col}_hour") * 3600)
        )

    def find_nearest_hour(key, hour):
        candidates = [
            h for k, h in history if k == key and (h >= hour if forward else h <= hour)
        ]
        return (min if forward else max)(candidates, default=None)

    joined_df = as_of_join(
        make_timestamped_df(probes, "asked"),
        make_timestamped_df(history, "logged"),
        ["key"],
        "asked",
        "logged",
        forward,
    )
    assert to_multiset(
        joined_df.select("key", "asked_hour", "logged_hour")
    ) == to_multiset([(*p, find_nearest_hour(*p)) for p in probes])


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(4).sample(range(100, 400), 300)
    star_edges = [(999, leaf) for leaf in range(500, 560)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
        (8, None),
    ]
    expected = (
        [(n, 100) for n in range(101, 400)]
        + [(n, 500) for n in [*range(501, 560), 999]]
        + [(2, 1), (3, 1)]
    )
    assert to_multiset(
        connected_components(make_df(spark, "a int, b int", edges), "a", "b")
    ) == to_multiset(expected)


def test_connected_components_converges_on_long_chain(spark):
    edges_df = spark.range(20_000).selectExpr("id", "id + 1 AS next")
    assert to_multiset(connected_components(edges_df, "id", "next").select("root")) == {
        (0,): 20_000
    }


def test_membership_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(60_000).selectExpr("concat('W', id % 20000) AS key")
    candidates_df = spark.range(50_000).selectExpr(
        "concat('W', id) AS key", "id < 20000 AS member"
    )
    membership_filter = MembershipFilter.build(members_df, "key")
    counts = to_multiset(
        membership_filter.screen(candidates_df, "key", "passed").select(
            "member", "passed"
        )
    )
    assert counts[True, True] == 20_000
    assert counts[False, True] < 0.005 * 30_000
    assert membership_filter.words.count() < 20_000 / 2.5


def test_frequent_values_are_exact_at_threshold(spark):
    items = (
        ["hot"] * 3000
        + ["just"] * 100
        + ["short"] * 99
        + [f"rare{n}" for n in range(6801)]
        + [None] * 5000
    )
    assert Counter(item is None for item in items)[False] == 10_000
    df = make_df(spark, "item string", [(item,) for item in items]).repartition(7)
    assert to_multiset(find_frequent_values(df, "item", one_in=100)) == to_multiset(
        [("hot", 3000, 10_000), ("just", 100, 10_000)]
    )
