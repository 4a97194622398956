"""Data quality checks for nulls, whitespace padding and duplicates that silently drop or multiply customer rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.columns import CUSTOMER_COLUMNS, USERNAME, WALLET
from attrsync.concurrency import run_concurrently
from attrsync.functions.values import first_matching_label, total
from attrsync.operators.partitions import (
    COPY_COUNT,
    PARTITION_ID,
    deduplicate_with_counts,
    estimate_num_partitions,
)
from attrsync.operators.rowsets import pool, union_with_origin, count_by_table
from attrsync.sources.schemas import CUSTOMER_SCHEMA, check_schema
from attrsync.sources.scratch import materialize


class KeyViolation(ValueError):
    """A customer table has null or conflicting keys."""


def find_key_violations(
    tables: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Find wallets in each customer table that are null, duplicated, or duplicated with conflicting values.

    With ``strict``, null and conflicting keys raise ``KeyViolation``; exact duplicates are harmless.
    """
    for name, table in tables.items():
        check_schema(name, table.schema, CUSTOMER_SCHEMA)
    checks = {"null_key": F.isnull(WALLET), "conflict": F.col("variants") > 1}
    violations = (
        union_with_origin("source", **tables)
        .groupBy("source", *CUSTOMER_COLUMNS)
        .count()
        .groupBy("source", WALLET)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter(F.isnull(WALLET) | (F.col("row_count") > 1))
        .select(
            "source",
            WALLET,
            first_matching_label(checks, "repeat").alias("problem"),
            "row_count",
            "variants",
        )
    )
    if strict:
        violations = materialize(violations)
        errors = (
            violations.filter("problem != 'repeat'")
            .groupBy("source", "problem")
            .count()
            .collect()
        )
        if errors:
            raise KeyViolation(
                ", ".join(
                    f"{count} {problem} in {source}"
                    for source, problem, count in sorted(errors)
                )
            )
    return violations


def find_orphan_usernames(accounts: DataFrame, **tables: DataFrame) -> DataFrame:
    """Find usernames (including null) with no matching account, with their row count in each named table."""
    counts = count_by_table(
        [USERNAME], _accounts=accounts.dropna(subset=USERNAME), **tables
    )
    return counts.filter("_accounts = 0").drop("_accounts")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts of rows, duplicate rows, nulls, distinct values and empty or padded strings per column.

    Each table is deduplicated, then aggregated to the distinct values of each column. Tables are counted eagerly
    to choose the partition count, so a larger table gets more tasks instead of larger ones.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [
        (name, column) for name, table in tables.items() for column in table.columns
    ]
    jobs = (
        partial(_values, table, columns.index((name, table.columns[0])))
        for name, table in tables.items()
    )
    # Add a zero-count placeholder per column so that empty tables still appear in the report.
    placeholders = spark.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS number", "0L AS copies", "0L AS distinct_rows"
    )
    value_counts = pool([*run_concurrently(spark, *jobs), placeholders])
    table_names, column_names = (
        F.lit(list(names))[F.col("number")] for names in zip(*columns)
    )
    profiles = value_counts.groupBy("number").agg(
        table_names.alias("table_name"),
        column_names.alias("column_name"),
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(copies - distinct_rows) AS surplus_rows"),
        F.expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr(
            "sum(if(value = '' OR startswith(value, ' ') OR endswith(value, ' '), copies, 0)) AS untidy_count"
        ),
    )
    return profiles.drop("number")


def _values(table: DataFrame, first_number: int) -> DataFrame:
    """Count total rows (``copies``) and ``distinct_rows`` per column ``number`` and ``value`` (cast to string)."""
    num_partitions = estimate_num_partitions(
        table.sparkSession, table.count() * len(table.columns)
    )
    # Use epoch microseconds because local timestamp strings are ambiguous when daylight saving time ends.
    values = [
        F.unix_micros(name) if dtype == "timestamp" else F.col(name)
        for name, dtype in table.dtypes
    ]
    string_values = F.array(*(value.cast("string") for value in values))
    exploded = deduplicate_with_counts(table, num_partitions).select(
        PARTITION_ID, COPY_COUNT, F.posexplode(string_values)
    )
    # Pre-aggregate within each partition so that a hot value is shuffled only once per task.
    subtotals = exploded.groupBy(PARTITION_ID, "pos", "col").agg(
        total(COPY_COUNT), F.count("*").alias("distinct_rows")
    )
    grouped = subtotals.repartition(num_partitions, "pos", "col").groupBy("pos", "col")
    return grouped.agg(total(COPY_COUNT), total("distinct_rows")).selectExpr(
        f"pos + {first_number} AS number",
        "col AS value",
        f"{COPY_COUNT} AS copies",
        "distinct_rows",
    )
