"""Mix sources to target weights by Pareto order sampling, with built-in functions only.

After Rosén, "On Sampling with Probability Proportional to Size" (1997). The plan is made on a table without the
texts and comes down to one row per source. Applying it is a lookup and a formula, so texts need no sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrsync.llm.expressions import unwrap_row, wrap_row, word_count
from attrsync.operators.batching import with_rank
from attrsync.operators.joins import lookup
from attrsync.sources.scratch import materialize_to_parquet, materialize

MIX_COLUMNS = ("size", "source_size", "target", "inclusion", "copies", "taken")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the values of ``cycle``, dealt over and over to the sources in order, null last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumn("order", F.struct(F.isnull("source"), "source"))
    )
    weight = F.lit([float(value) for value in cycle])[
        (F.col("_rank") % len(cycle)).cast("int")
    ]
    return with_rank(sources, "order").select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Decide how many ``copies`` of each row a mix takes.

    The sources share ``scale`` times the size of all rows by ``weights`` (``source``, ``weight``). A source's
    ``target`` stops at ``max_copies`` times its ``source_size``, and the excess is shared among the others.

    Every row first gets the whole copies that its source's target allows. For the rest, a row has an ``inclusion``
    probability in proportion to its ``importance``; where that would exceed 1, the copy is certain. Rows are ranked
    by random odds over inclusion odds, and the sample is the head of that order whose size comes nearest to the
    rest. So a source's ``taken`` sizes miss its target by at most half of one row, and reruns agree.

    ``size`` defaults to the words of ``text``; ``F.lit(1)`` fixes the sample's number of rows instead. ``importance``
    defaults to ``log(1 + size)``, a mild preference for full texts over fragments. Rows of null, zero or negative
    size get no copies, and those of such importance only whole ones. Null is a source like any other, and a source
    without a weight gets nothing. Rows that tie in rank, such as repeated ones, are taken or left as one row. An
    empty table stays empty. ``MIX_COLUMNS`` are added, and replace any columns of the same name.
    """
    size = F.greatest(
        word_count("text") if size is None else size.cast("long"), F.lit(0)
    )
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / (
        1 << 52
    )
    described = [wrap_row(), "source", size.alias("size"), draw.alias("draw")]
    if importance is None:
        rows = docs.select(*described).withColumn("importance", F.log1p("size"))
    else:
        usable = F.greatest(F.nanvl(importance.cast("double"), F.lit(0.0)), F.lit(0.0))
        rows = docs.select(*described, usable.alias("importance"))
    items = materialize(rows.drop("row"))
    shares = _compute_source_allocations(items, weights, scale, max_copies)
    plan = materialize_to_parquet(
        _join_on_source(shares, _find_sample_cutoffs(_join_on_source(items, shares))),
        "mix",
    )

    drawn = (F.col("importance") > 0) & F.coalesce(
        _rank() <= F.col("last_rank"), F.lit(False)
    )
    copies = F.when(F.col("size") > 0, F.col("whole") + drawn.cast("int")).otherwise(0)
    added = (
        F.col("size"),
        F.col("source_size"),
        F.col("target"),
        _inclusion_probability(),
        copies,
        copies * F.col("size"),
    )
    return unwrap_row(_join_on_source(rows, plan), dict(zip(MIX_COLUMNS, added)))


def apply_mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs``, unchanged, as often as ``plan_mix`` takes it under the same options."""
    planned = plan_mix(docs.withColumn("_original", F.struct("*")), weights, **options)
    return planned.select(F.inline(F.array_repeat("_original", F.col("copies"))))


def _join_on_source(rows: DataFrame, other: DataFrame) -> DataFrame:
    return lookup(rows, other, ["source"], nulls_match=True)


def _inclusion_probability() -> Column:
    return F.least(F.coalesce("level", F.lit(0.0)) * F.col("importance"), F.lit(1.0))


def _rank() -> Column:
    """Random odds over inclusion odds, as ``q / (1 + q)``: the same order, from 0 for a certain row to 1."""
    against = F.col("draw") * (1 - _inclusion_probability())
    in_favour = (1 - F.col("draw")) * _inclusion_probability()
    return against / (against + in_favour)


def _compute_source_allocations(
    items: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """For each source its ``target``, its ``whole`` copies, the ``rest``, and the ``level`` that scales importance."""
    sizes = items.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("cells")
    )
    weighed = _join_on_source(
        sizes,
        weights.groupBy("source").agg(F.max("weight").cast("double").alias("weight")),
    )
    limits = {
        "weight": F.greatest("weight", F.lit(0.0)),
        "cap": F.col("source_size") * float(max_copies),
    }
    sources = materialize(weighed.withColumns({**limits, "pool": F.lit(0)}))
    budget = sources.groupBy("pool").agg(
        (F.sum("source_size") * float(scale)).alias("budget")
    )
    target = F.least("cap", F.col("level") * F.col("weight"))
    whole = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    targets = lookup(
        sources, _compute_fill_levels(sources, budget, "pool", 1e-12), ["pool"]
    ).select(
        "source",
        "source_size",
        "cells",
        target.alias("target"),
        whole.alias("whole"),
        (target - whole * F.col("source_size")).alias("rest"),
    )
    drawable = items.select(
        "source",
        (F.col("size") * F.col("importance")).alias("weight"),
        F.col("size").alias("cap"),
    )
    levels = _compute_fill_levels(
        drawable, targets.selectExpr("source", "rest AS budget"), "source", 1e-2
    )
    return materialize_to_parquet(_join_on_source(targets, levels), "shares")


def _compute_fill_levels(
    items: DataFrame, budgets: DataFrame, key: str, tolerance: float
) -> DataFrame:
    """For each ``key``, the ``level`` at which the items' ``min(cap, level * weight)`` add up to the ``budget``.

    Each pass shares what the full items leave among the others, until no level rises by more than ``tolerance``.
    """
    levels = budgets.withColumn("level", F.lit(0.0))
    full = F.col("level") * F.col("weight") >= F.col("cap")
    spent = F.sum(F.when(full, F.col("cap")).otherwise(0))
    open_weight = F.sum(F.when(~full, F.col("weight")))
    while True:
        groups = lookup(items, levels, [key], nulls_match=True).groupBy(
            key, "budget", "level"
        )
        raised = F.greatest("level", F.try_divide(F.col("budget") - spent, open_weight))
        step = materialize_to_parquet(groups.agg(raised.alias("raised")), "levels")
        levels = step.select(key, "budget", F.col("raised").alias("level"))
        if step.filter(F.col("raised") > F.col("level") * (1 + tolerance)).isEmpty():
            return levels.drop("budget")


def _find_sample_cutoffs(items: DataFrame) -> DataFrame:
    """For each source, the ``last_rank`` in its sample.

    A histogram of the ranks finds the cell in which the sample ends, and only that cell is sorted. With as many
    cells as the root of a source's rows, neither step gives a task more than about that root.
    """
    ranked = items.filter("size > 0 AND importance > 0").withColumn("rank", _rank())
    ranked = ranked.withColumn("cell", F.floor(F.col("rank") * F.col("cells")))

    def earlier(order: str):
        return (
            Window.partitionBy("source")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    cells = ranked.groupBy("source", "rest", "cell").agg(
        F.sum("size").alias("size"), F.max("rank").alias("rank")
    )
    reached = cells.select(
        "source",
        "cell",
        (
            F.col("rest") - F.coalesce(F.sum("size").over(earlier("cell")), F.lit(0))
        ).alias("missing"),
        F.max("rank").over(earlier("cell")).alias("rank_before"),
    ).filter("missing > 0")
    last_cell = F.max(F.struct("cell", "missing", "rank_before")).alias("last")
    ends = materialize_to_parquet(
        reached.groupBy("source").agg(last_cell).select("source", "last.*"), "cells"
    )
    inside = lookup(ranked, ends, ["source", "cell"], "inner", nulls_match=True)
    ties = inside.groupBy("source", "missing", "rank_before", "rank").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        F.coalesce(F.sum("size").over(earlier("rank")), F.lit(0)) + F.col("size") / 2
    )
    taken = ties.withColumn(
        "rank",
        F.when(midpoint <= F.col("missing"), F.col("rank")).otherwise(
            F.col("rank_before")
        ),
    )
    return taken.groupBy("source").agg(F.max("rank").alias("last_rank"))
