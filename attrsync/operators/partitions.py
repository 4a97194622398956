"""Partition sizing for high-cardinality aggregations, where nearly every row is its own group.

These aggregations hold a task's entire input in a hash table. Spark sizes tasks by compressed bytes, which greatly
underestimates that memory, especially if rows are then unpivoted. Partitions are therefore sized by cell count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_ID = "_part"
COPY_COUNT = "_copies"

_CELLS_PER_TASK = 1_000_000


def estimate_num_partitions(spark: SparkSession, num_cells: int) -> int:
    """Return a partition count that uses all cores and averages at most ``_CELLS_PER_TASK`` cells per partition."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_cells / _CELLS_PER_TASK)
    )


def deduplicate_with_counts(df: DataFrame, num_partitions: int) -> DataFrame:
    """Return each distinct row with its number of occurrences (``COPY_COUNT``) and its ``PARTITION_ID``.

    Grouping the result by ``PARTITION_ID`` and any other columns needs no further shuffle. Pre-aggregating all rows
    before repartitioning would need a hash table for an entire input split, so it is done only for partitions that a
    first pass finds to be skewed.
    """
    bucketed = df.withColumn(
        PARTITION_ID, F.pmod(F.xxhash64(*df.columns), F.lit(num_partitions)).cast("int")
    )
    is_oversized = F.col("count") * len(df.columns) > 2 * _CELLS_PER_TASK
    skewed_ids = [
        part_id
        for part_id, _ in bucketed.groupBy(PARTITION_ID)
        .count()
        .filter(is_oversized)
        .collect()
    ]
    shuffle_input = bucketed.withColumn(COPY_COUNT, F.lit(1))

    def sum_counts(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*bucketed.columns).agg(
            F.sum(COPY_COUNT).alias(COPY_COUNT)
        )

    if skewed_ids:
        is_skewed = F.col(PARTITION_ID).isin(skewed_ids)
        shuffle_input = shuffle_input.filter(~is_skewed).unionByName(
            sum_counts(shuffle_input.filter(is_skewed))
        )
    return sum_counts(shuffle_input.repartitionById(num_partitions, PARTITION_ID))
