"""Sketches for large key columns: a Bloom filter and heavy-hitter detection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.operators.joins import lookup

# 20 bits per key, with six bits set in one 64-bit word, gives a false positive rate of about 1 in 500.
_BITS_PER_KEY = 20
_BITS_SET_PER_KEY = 6
_WORD_BITS = 64

# Each task produces one frequent-items summary and a single task merges them, so cap the number of summaries.
_MAX_SUMMARIES = 8_000


@dataclass(frozen=True)
class MembershipFilter:
    """A blocked Bloom filter stored as a table of 64-bit words, so it does not have to fit on one machine.

    All bits for a key are in one word, so a membership test is a single equi-join. Every row includes
    ``word_count``, so the table is self-contained and can be persisted like any other.
    """

    words: DataFrame

    @classmethod
    def build(cls, df: DataFrame, key: str) -> MembershipFilter:
        """Build a filter from the non-null values of ``key``, sized by their approximate distinct count."""
        keys = df.select(key).dropna()
        distinct_count = keys.agg(F.approx_count_distinct(key)).first()[0]
        word_count = distinct_count * _BITS_PER_KEY // _WORD_BITS + 1
        words = keys.groupBy(_word(key, word_count).alias("word")).agg(
            F.bit_or(_bit_mask(key)).alias("bits")
        )
        return cls(words.withColumn("word_count", F.lit(word_count).cast("long")))

    def screen(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add the membership test result as ``flag_col``, with rare false positives and no false negatives."""
        metadata = self.words.select("word_count").first()
        if metadata is None:
            return df.withColumn(flag_col, F.lit(False))
        words = self.words.selectExpr("word AS _word", "bits AS _bits")
        probed = lookup(
            df.withColumn("_word", _word(key, metadata.word_count)), words, ["_word"]
        )
        missing_bits = _bit_mask(key).bitwiseAND(F.bitwise_not(F.zeroifnull("_bits")))
        return probed.select(
            *df.columns, (F.isnotnull(key) & (missing_bits == 0)).alias(flag_col)
        )


def _word(key: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(word_count))


def _bit_mask(key: str) -> Column:
    """Build the key's bit mask within its word, using 6-bit slices of a second hash as bit positions."""
    position_hash = F.xxhash64(F.lit("mask"), key)
    one = F.lit(1).cast("long")
    bits = [
        F.call_function(
            "shiftleft",
            one,
            F.shiftright(position_hash, 6 * index)
            .bitwiseAND(_WORD_BITS - 1)
            .cast("int"),
        )
        for index in range(_BITS_SET_PER_KEY)
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def find_frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return each ``value`` whose count (``rows``) is at least ``1 / one_in`` of the column's non-null ``total``.

    The first pass uses a fixed number of counters per task to find a superset of the frequent values. The second
    counts these candidates exactly and puts all other values in one group, so the long tail is never shuffled.
    """
    values = df.select(F.col(column).alias("value")).dropna()
    frequent_items = (
        values.coalesce(_MAX_SUMMARIES)
        .freqItems(["value"], support=1 / (2 * one_in))
        .first()[0]
    )
    # Small enough to broadcast: at most 2 * one_in rows.
    candidates = F.broadcast(
        df.sparkSession.createDataFrame(
            pa.table({"value": frequent_items}), values.schema
        )
    )
    counts = (
        values.join(
            candidates.toDF("candidate"), F.col("value") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    summary = counts.agg(
        F.collect_list(F.struct("value", "rows")).alias("counts"),
        F.sum("rows").alias("total"),
    )
    counts_with_total = summary.select(F.inline("counts"), "total")
    return counts_with_total.filter(
        F.isnotnull("value") & (F.col("rows") * one_in >= F.col("total"))
    )
