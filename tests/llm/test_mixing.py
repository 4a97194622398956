"""Check source targets against exact fractions, and samples against their inclusion probabilities."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from attrsync.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from attrsync.llm.queries import plan_source_mix
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, uses_python
from tests.support import to_multiset, make_df

WEIGHT_SCHEMA = "source string, weight double"


def compute_exact_targets(sizes):
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = [None, "b", "\U0001d416", "Ｗ", "B", "b", ""]
    weights = assign_cyclic_weights(
        make_df(spark, DOCUMENT_SCHEMA, [(0, "", source) for source in sources]),
        (3, 1, 2),
    )
    assert to_multiset(weights) == to_multiset(
        [("", 3), ("B", 1), ("b", 2), ("Ｗ", 3), ("\U0001d416", 1), (None, 2)]
    )


def test_query_meets_every_target_within_half_a_document(spark, sample_data):
    mix_df = plan_source_mix(spark, sample_data)
    assert not uses_python(mix_df)
    rows_by_source = defaultdict(list)
    for row in mix_df.collect():
        rows_by_source[row.source].append(row)
    targets = compute_exact_targets(
        {
            source: sum(row.size for row in rows)
            for source, rows in rows_by_source.items()
        }
    )
    for source, rows in rows_by_source.items():
        assert rows[0].target == pytest.approx(float(targets[source]), rel=1e-12)
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in rows
        )


def test_fixed_size_sample_follows_inclusion_probabilities_regardless_of_partitioning(
    spark,
):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "'s' AS source", "array(0, 1, 3, 100)[int(id % 4)] AS score"
    )
    options = {"scale": 1.45, "size": F.lit(1), "importance": F.col("score")}
    weights = make_df(spark, WEIGHT_SCHEMA, [("s", 1)])
    plan_rows = plan_mix(docs, weights, **options).collect()
    extra_copies = Counter(row.score for row in plan_rows if row.copies == 2)
    assert {row.copies for row in plan_rows} == {1, 2} and extra_copies.total() == 1800
    assert {row.score: round(row.inclusion, 6) for row in plan_rows} == {
        0: 0,
        1: 0.2,
        3: 0.6,
        100: 1,
    }
    assert (extra_copies[0], extra_copies[100]) == (0, 1000) and abs(
        extra_copies[1] - 200
    ) < 40
    assert sorted(
        plan_mix(docs.repartition(5), weights, **options).collect()
    ) == sorted(plan_rows)


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    rows = [
        (1, "a b", None, 9),
        (1, "a b", None, 9),
        (None, "c " * 20_000, None, 8),
        (2, None, None, 7),
    ]
    rows += [(3, "", "blank", 6), (4, "d " * 20_000, "unweighted", 5)]
    docs = make_df(spark, f"{DOCUMENT_SCHEMA}, copies int", rows)
    weights = make_df(
        spark,
        WEIGHT_SCHEMA,
        [(None, 1), ("blank", 5), ("absent", 5), ("unweighted", None)],
    )
    assert to_multiset(apply_mix(docs, weights, scale=1.5)) == to_multiset(rows[:3] * 2)
    assert plan_mix(documents(spark, []), weights).isEmpty()
