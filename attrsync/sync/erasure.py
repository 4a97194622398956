"""Remove erased customers from stored tables and report removal counts.

A purge publishes new table versions. Erasure is only complete once the folders listed by
``Table.superseded_folders`` have also expired, which the library leaves to the storage retention policy.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.columns import WALLET
from attrsync.concurrency import run_concurrently
from attrsync.crm.receipts import explode_customers
from attrsync.operators.joins import lookup
from attrsync.operators.rowsets import count_by_table
from attrsync.sources.scratch import materialize
from attrsync.sources.tables import Table

_CUSTOMER_IDS_COLUMN = "customer_ids"


class IncompletePurge(RuntimeError):
    """Raised when an erased wallet is still stored after a purge."""


def purge(
    erased: DataFrame, tables: Mapping[str, Table], key: str = WALLET
) -> DataFrame:
    """Rewrite each table without the ``erased`` customers and verify that none remain.

    Matching rows are deleted from tables with the ``key`` column. Receipt tables keep every row, with the erased IDs
    removed from their customer arrays. Returns one row per erased customer, with a removal count column for each name
    in ``tables``.
    """
    erased = materialize(erased.select(key).dropna().distinct())
    removal_counts = materialize(_count_erased_occurrences(erased, tables))
    remove_erased = partial(_remove_erased_wallets, erased=erased)
    run_concurrently(
        erased.sparkSession,
        *(partial(table.rewrite, remove_erased) for table in tables.values()),
    )
    if (
        not _count_erased_occurrences(erased, tables)
        .filter(sum(map(F.col, tables)) > 0)
        .isEmpty()
    ):
        raise IncompletePurge(
            "erased wallets remain; was a table written to during the purge?"
        )
    return removal_counts


def _count_erased_occurrences(
    erased: DataFrame, tables: Mapping[str, Table]
) -> DataFrame:
    (key_field,) = erased.schema

    def find_occurrences(rows: DataFrame) -> DataFrame:
        if _CUSTOMER_IDS_COLUMN in rows.columns:
            rows = explode_customers(rows).select(
                F.col(WALLET).cast(key_field.dataType).alias(key_field.name)
            )
        return lookup(
            rows.select(key_field.name), erased, [key_field.name], "left_semi"
        )

    occurrences_by_table = {
        name: find_occurrences(table.read()) for name, table in tables.items()
    }
    return count_by_table(
        [key_field.name], _erased=erased, **occurrences_by_table
    ).drop("_erased")


def _remove_erased_wallets(rows: DataFrame, erased: DataFrame) -> DataFrame:
    if _CUSTOMER_IDS_COLUMN not in rows.columns:
        return lookup(rows, erased, erased.columns, "left_anti")
    # Receipts have no key, so use the hash of the customer array as the join key. Hash collisions are harmless:
    # they only merge sets of erased wallets, so no other customer is removed.
    hashed_receipts = rows.withColumn("_list", F.xxhash64(_CUSTOMER_IDS_COLUMN))
    receipt_wallets = hashed_receipts.select(
        "_list", F.explode(F.array_distinct(_CUSTOMER_IDS_COLUMN)).alias(WALLET)
    )
    matched_wallets = lookup(
        receipt_wallets,
        erased.select(erased[0].cast("string").alias(WALLET)),
        [WALLET],
        "left_semi",
    )
    erased_by_hash = matched_wallets.groupBy("_list").agg(
        F.collect_set(WALLET).alias("_erased")
    )
    remaining_ids = F.filter(
        _CUSTOMER_IDS_COLUMN,
        lambda wallet: ~F.coalesce(F.array_contains("_erased", wallet), F.lit(False)),
    )
    return (
        lookup(hashed_receipts, erased_by_hash, ["_list"])
        .withColumn(_CUSTOMER_IDS_COLUMN, remaining_ids)
        .select(*rows.columns)
    )
