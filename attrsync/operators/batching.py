"""Split ordered keys into consecutive, evenly sized batches without a single-partition sort."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.functions.values import integer_divide
from attrsync.sources.scratch import materialize

# ``monotonically_increasing_id`` puts the per-partition row number in the lower 33 bits and the partition ID above.
_ROW_BITS = 33


def required_batch_count(total: Column, max_size: int) -> Column:
    """Return the number of batches for ``total`` keys: one if they fit, otherwise ``total div max_size + 1``."""
    return F.least(
        total,
        F.when(total <= max_size, 1).otherwise(integer_divide(total, max_size) + 1),
    )


def assign_batches(
    df: DataFrame,
    key: str,
    max_size: int,
    within: str | None = None,
    presorted: bool = False,
) -> DataFrame:
    """Add ``batch_id``, ``position`` (both zero-based) and ``batch_size``. ``key`` must be unique.

    Batches follow key order, and the remainder goes to the first batches: 2,000 keys with a ``max_size`` of 1,000
    give 667, 667 and 666. ``within`` names a non-null, low-cardinality column, such as brand, whose groups are batched
    separately. Set ``presorted`` if ``df`` was materialized in that order, to skip sorting and materializing it again.
    """
    if max_size < 1:
        raise ValueError(f"a batch must hold at least one key, not {max_size}")
    ranked = with_rank(df, key, within, presorted).withColumn(
        "_batches", required_batch_count(F.col("_total"), max_size)
    )
    # The first ``_large`` batches hold ``_small + 1`` keys. For later batches, subtracting those extra keys from the
    # rank lets every batch be treated as having size ``_small``.
    sized = ranked.selectExpr(
        "*", "_total div _batches AS _small", "_total % _batches AS _large"
    ).selectExpr(
        "*",
        "if(_rank < _large * (_small + 1), _small + 1, _small) AS batch_size",
        "if(_rank < _large * (_small + 1), _rank, _rank - _large) AS _offset",
    )
    batch_columns = [
        F.expr("_offset div batch_size AS batch_id"),
        F.expr("_offset % batch_size AS position"),
    ]
    return sized.select(*df.columns, *batch_columns, "batch_size")


def with_rank(
    df: DataFrame, key: str, within: str | None = None, presorted: bool = False
) -> DataFrame:
    """Add each row's zero-based ``_rank`` in key order and the ``_total`` row count of its group.

    Rows are numbered within each range partition and materialized, so that losing an executor cannot change the IDs.
    Only one count per partition and group is collected to convert the IDs to global ranks. ``presorted`` input must
    already be materialized in this order, which makes its IDs equally stable.
    """
    sort_cols = [within, key] if within else [key]
    row_id = F.monotonically_increasing_id()
    if presorted:
        indexed = df.withColumn("_id", row_id)
    else:
        indexed = materialize(
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumn("_id", row_id)
        )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    group = F.col(within) if within else F.lit("")
    offsets = {}
    group_starts = {}
    group_counts = Counter()
    for partition, group_value, row_count in sorted(
        indexed.groupBy(partition_id, group).count().collect()
    ):
        offsets.setdefault(partition, group_counts.total() - (partition << _ROW_BITS))
        group_starts.setdefault(group_value, group_counts.total())
        group_counts[group_value] += row_count
    if not group_counts:
        return indexed.limit(0).withColumns(
            {"_rank": F.col("_id"), "_total": F.col("_id")}
        )

    def lookup_by_group(mapping: dict) -> Column:
        return F.create_map(
            *(F.lit(item) for entry in mapping.items() for item in entry)
        )[group].cast("long")

    partition_offsets = F.expr(
        f"array({', '.join(f'{offsets.get(idx, 0)}L' for idx in range(max(offsets) + 1))})"
    )
    rank = (
        F.col("_id") + partition_offsets[partition_id] - lookup_by_group(group_starts)
    )
    return indexed.withColumns({"_rank": rank, "_total": lookup_by_group(group_counts)})
