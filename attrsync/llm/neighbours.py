"""Co-locate each row with its neighbours in key order, in one shuffle and without sending all rows to one task."""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrsync.llm.batches import get_shuffle_partitions
from attrsync.operators.batching import with_rank

_MIN_KEYS_PER_RADIUS = 16


def range_partition_with_overlap(df: DataFrame, key: str, radius: int) -> DataFrame:
    """Partition ``df`` into equal-sized, overlapping ranges of the non-null column ``key``.

    Adds ``stretch`` (the partition id) and ``own`` (true only in a row's primary partition). Rows within ``radius``
    keys on either side of a range are replicated into it, so results do not depend on the partition boundaries.
    Only keys near the boundaries are collected to the driver: ``2 * radius`` per shuffle partition.
    """
    ranked = with_rank(df.select(key).distinct(), key)
    range_size = F.greatest(
        F.ceil(F.col("_total") / get_shuffle_partitions(df)),
        F.lit(_MIN_KEYS_PER_RADIUS * radius),
    )
    shifted_rank = F.col("_rank") + radius
    boundary_offsets = ranked.select(
        key,
        F.floor(shifted_rank / range_size).alias("cut"),
        (shifted_rank % range_size - radius).alias("past"),
    )
    edge_rows = boundary_offsets.filter(
        (F.col("cut") > 0) & (F.col("past") < radius)
    ).collect()
    boundaries = sorted(value for value, _, offset in edge_rows if offset == 0)
    replica_by_key = {
        value: boundary_id - (offset >= 0)
        for value, boundary_id, offset in edge_rows
        if boundary_id <= len(boundaries)
    }

    def get_target_partitions(keys):
        assignments = [
            (bisect_right(boundaries, value), replica_by_key.get(value))
            for value in keys.to_pylist()
        ]
        return pa.array(
            [pair[:1] if pair[1] is None else pair for pair in assignments],
            pa.list_(pa.int32()),
        )

    assigned = df.select(
        "*",
        F.posexplode_outer(F.arrow_udf(get_target_partitions, "array<int>")(key)).alias(
            "own", "stretch"
        ),
    )
    return assigned.withColumn("own", F.col("own") == 0).repartitionById(
        len(boundaries) + 1, "stretch"
    )


def range_partition_with_run_heads(
    df: DataFrame, run_heads: DataFrame, key: str, radius: int
) -> DataFrame:
    """Partition ``df`` into equal-sized ranges of ``key``, replicating nearby ``run_heads`` into each partition.

    A run head represents the rows from its own unique key up to the next head's, which may span several partitions.
    Returns the columns of both inputs plus ``stretch`` (the partition id). Each row appears once, and each head
    appears in every partition that may contain a row within ``radius`` runs of it. Only ``2 * radius + 3`` keys per
    shuffle partition are collected to the driver.
    """
    ranked = with_rank(df.select(key).distinct(), key)
    range_size = F.greatest(
        F.ceil(F.col("_total") / get_shuffle_partitions(df)),
        F.lit(_MIN_KEYS_PER_RADIUS * radius),
    )
    boundaries = sorted(
        row[key]
        for row in ranked.filter(
            (F.col("_rank") > 0) & (F.col("_rank") % range_size == 0)
        ).collect()
    )

    def get_primary_partition(keys):
        return pa.array(
            [bisect_right(boundaries, value) for value in keys.to_pylist()], pa.int32()
        )

    partition_id = F.arrow_udf(get_primary_partition, "int")(key).alias("stretch")
    window = Window.partitionBy("stretch").orderBy(key)
    is_edge = F.isnull(F.lag(key, radius + 1).over(window)) | F.isnull(
        F.lead(key, radius + 1).over(window)
    )
    edge_keys = sorted(
        row[key]
        for row in run_heads.select(key, partition_id)
        .withColumn("edge", is_edge)
        .filter("edge")
        .collect()
    )
    edge_partitions = (
        [0] * radius
        + [bisect_right(boundaries, value) for value in edge_keys]
        + [len(boundaries)] * (radius + 1)
    )
    partitions_by_key = {
        value: range(edge_partitions[i], edge_partitions[i + 2 * radius + 1] + 1)
        for i, value in enumerate(edge_keys)
    }

    def get_target_partitions(keys):
        assignments = [
            list(partitions_by_key.get(value) or [bisect_right(boundaries, value)])
            for value in keys.to_pylist()
        ]
        return pa.array(assignments, pa.list_(pa.int32()))

    replicated_heads = run_heads.withColumn(
        "stretch",
        F.explode_outer(F.arrow_udf(get_target_partitions, "array<int>")(key)),
    )
    assigned = df.select("*", partition_id).unionByName(
        replicated_heads, allowMissingColumns=True
    )
    return assigned.repartitionById(len(boundaries) + 1, "stretch")
