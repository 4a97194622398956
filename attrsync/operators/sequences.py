"""Skew-tolerant window calculations for keys too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrsync.operators.joins import lookup


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    totals: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<c>``, ``next_<c>`` and the running sum ``total_<c>`` per key, ordered by ``order_col``.

    Equivalent to ``lag``, ``lead`` and ``sum`` over a window partitioned by key. ``order_col`` must be non-null and
    unique per key, and ``bucket`` must be non-decreasing in that order (e.g. the hour of a timestamp). Buckets are
    processed independently. Only their first and last rows are used to propagate values between buckets, so the
    task that spans an entire hot key receives two rows per bucket.
    """
    is_first = F.col("_first")
    is_last = F.col("_last")
    bucket_window = Window.partitionBy(*keys, "_cell").orderBy(order_col)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(order_col)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_boundaries = boundary_window.rowsBetween(Window.unboundedPreceding, -1)

    offset_exprs = {f"previous_{name}": (F.lag(name), is_first) for name in previous}
    offset_exprs |= {f"next_{name}": (F.lead(name), is_last) for name in following}
    sum_exprs = {f"total_{name}": F.sum(name) for name in totals}

    scanned = rows.withColumn("_cell", bucket).withColumns(
        {
            "_first": F.isnull(F.lag(order_col).over(bucket_window)),
            "_last": F.isnull(F.lead(order_col).over(bucket_window)),
        }
        | {name: expr.over(bucket_window) for name, (expr, _) in offset_exprs.items()}
        | {name: expr.over(running_window) for name, expr in sum_exprs.items()}
    )
    scanned = scanned.withColumn(
        "_lane", F.when(~is_first & ~is_last, F.col("_cell"))
    ).withColumns(
        {
            name: F.when(is_boundary, expr.over(boundary_window)).otherwise(F.col(name))
            for name, (expr, is_boundary) in offset_exprs.items()
        }
        | {
            f"_before_{name}": F.sum(F.when(is_last, F.col(name))).over(
                preceding_boundaries
            )
            for name in sum_exprs
        }
    )
    scanned = scanned.withColumns(
        {
            name: F.col(name)
            + F.zeroifnull(F.first(f"_before_{name}").over(running_window))
            for name in sum_exprs
        }
    )
    return scanned.select(*rows.columns, *offset_exprs, *sum_exprs)


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, cell_width: int
) -> DataFrame:
    """Compute the exact ``median`` of a non-null numeric column per key, averaging the middle two for even counts.

    Spark's built-in ``median`` holds all values of a key in one task. Instead, a histogram with buckets of width
    ``cell_width`` locates the median, and only the one or two buckets around it are sorted. ``rows`` is read twice.
    """
    key_window = Window.partitionBy(*keys)
    row_count = F.col("_size")
    rows_before = F.col("_before")
    midpoint = F.col("_half")
    contains_median = (rows_before <= midpoint) & (rows_before + row_count >= midpoint)

    rows = rows.select(
        *keys, value_col, F.floor(F.col(value_col) / cell_width).alias("_cell")
    )
    median_buckets = (
        rows.groupBy(*keys, "_cell")
        .agg(F.count("*").alias("_size"))
        .withColumn(
            "_before", F.sum(row_count).over(key_window.orderBy("_cell")) - row_count
        )
        .withColumn("_half", F.sum(row_count).over(key_window) / 2)
        .filter(contains_median)
    )
    middle_values = (
        lookup(
            rows,
            median_buckets.drop("_size"),
            [*keys, "_cell"],
            "inner",
            nulls_match=True,
        )
        .groupBy(*keys, value_col, "_before", "_half")
        .agg(F.count("*").alias("_size"))
        .withColumn(
            "_before",
            F.min(rows_before).over(key_window)
            + F.sum(row_count).over(key_window.orderBy(value_col))
            - row_count,
        )
        .filter(contains_median)
    )
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))
