"""Multiset operations on DataFrames. Columns are matched by name and comparisons are null-safe.

Comparisons union their inputs and aggregate once instead of joining. This needs a single shuffle, and duplicate
rows are combined map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.operators.joins import lookup, not_matching


def pool(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_origin(origin_col: str, /, **tables: DataFrame) -> DataFrame:
    """Union the named tables, recording each row's source table name in ``origin_col``."""
    return pool(
        table.withColumn(origin_col, F.lit(name)) for name, table in tables.items()
    )


def count_by_table(columns: Sequence[str], /, **tables: DataFrame) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count in each named table."""
    counts = [F.count_if(F.col("_origin") == name).alias(name) for name in tables]
    return union_with_origin("_origin", **tables).groupBy(*columns).agg(*counts)


def flag_presence_by_table(columns: Sequence[str], /, **tables: DataFrame) -> DataFrame:
    """Return each distinct combination of ``columns`` with a boolean presence flag for each named table.

    All flags derive from one bitmask, so plan branches that read different flags still reuse the same shuffle.
    """
    bits = {name: 1 << position for position, name in enumerate(tables)}
    unioned = pool(
        table.withColumn("_bit", F.lit(bits[name])) for name, table in tables.items()
    )
    flags = [
        (F.col("_bits").bitwiseAND(bit) != 0).alias(name) for name, bit in bits.items()
    ]
    return (
        unioned.groupBy(*columns)
        .agg(F.bit_or("_bit").alias("_bits"))
        .select(*columns, *flags)
    )


def drop_non_unique_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows that are unique on ``columns`` (default: all). Unlike ``distinct``, drop every copy of a duplicate."""
    columns = columns or df.columns
    passthrough_cols = [
        F.any_value(name).alias(name) for name in df.columns if name not in columns
    ]
    counts = df.groupBy(*columns).agg(F.count("*").alias("_copies"), *passthrough_cols)
    return counts.filter("_copies = 1").select(*df.columns)


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` on ``keys``. Matched rows are replaced in full; no keys are deleted."""
    return pool([not_matching(existing, incoming, keys, nulls_match=True), incoming])


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to ``order_by``. Also supports streaming DataFrames.

    Uses an aggregate instead of a ranking window, so each task shuffles only one candidate per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def get_latest_rows(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the rows with the latest ``time_col`` for each key, including ties."""
    latest_times = df.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    return lookup(df, latest_times, [*keys, time_col], "left_semi", nulls_match=True)
