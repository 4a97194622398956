"""Joins that are robust to key skew.

Adaptive query execution (AQE) splits a skewed partition on a join's left side, but only if both sides come directly
from a shuffle. A right side that was just aggregated on the join key needs no shuffle, which silently disables the
split. A null-safe comparison hashes differently from a plain key, so these joins always use one: the right side,
already reduced to one row per key, is reshuffled and a hot key on the left can be split. No broadcast hints are
used, so broadcasting is left to Spark's own size threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrsync.functions.times import DAY, period_number


def lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``other`` on ``keys``, adding the non-key columns of ``other``."""
    aliases = {key: f"_other_{key}" for key in keys}
    if not nulls_match:
        other = other.dropna(subset=list(keys))
    condition = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def matching(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other`` (left semi join). Duplicates in ``other`` cause no fan-out."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi", nulls_match)


def not_matching(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in ``other`` (left anti join)."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti", nulls_match)


def mark_matching(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's key exists in ``other``."""
    flagged_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup(rows, flagged_keys, keys, nulls_match=nulls_match).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    row_time: str,
    history_time: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to its key's latest ``history`` entry at or before ``row_time``, or nulls if there is none.

    With ``forward``, use the earliest entry at or after ``row_time``. ``history`` must be unique per key and
    timestamp and have few entries per key and day, like a log of scheduled runs; ``rows`` may be arbitrarily skewed.
    Each (key, day) bucket holds that day's entries plus the nearest one from another day, so a row is never joined
    to its key's full history.
    """
    payload = [
        history_time,
        *(name for name in history.columns if name not in (*keys, history_time)),
    ]
    rows = rows.withColumn("_day", period_number(row_time, DAY))
    entries = history.select(
        *keys,
        period_number(history_time, DAY).alias("_day"),
        F.struct(*payload).alias("_entry"),
    )
    buckets = (
        entries.unionByName(rows.select(*keys, "_day"), allowMissingColumns=True)
        .groupBy(*keys, "_day")
        .agg(F.sort_array(F.collect_list("_entry"), asc=not forward).alias("_entries"))
    )
    last_idx = F.lit(-1)
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_day") if forward else F.asc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = buckets.withColumn(
        "_carried",
        F.last(F.try_element_at("_entries", last_idx), ignorenulls=True).over(window),
    )

    def is_candidate(entry):
        return (
            entry[history_time] >= F.col(row_time)
            if forward
            else entry[history_time] <= F.col(row_time)
        )

    nearest = F.coalesce(
        F.try_element_at(F.filter("_entries", is_candidate), last_idx), "_carried"
    )
    joined = lookup(rows, buckets, [*keys, "_day"]).withColumn("_nearest", nearest)
    return joined.select("*", "_nearest.*").drop(
        "_day", "_entries", "_carried", "_nearest"
    )
