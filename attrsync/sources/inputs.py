"""Read input tables by role from the catalog, Parquet paths or DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from attrsync.concurrency import run_concurrently
from attrsync.operators.rowsets import pool
from attrsync.sources.schemas import SCHEMAS, check_schema, override_types

# A table location: a catalog table name, a Parquet path (must contain a slash), a sequence of Parquet paths, or a
# DataFrame supplied by the caller.
Location = str | Sequence[str] | DataFrame


def get_input_locations(input_dir: str) -> dict[str, str]:
    """Map each input role to its ``<role>.parquet`` path under ``input_dir``."""
    return {role: f"{input_dir}/{role}.parquet" for role in SCHEMAS}


def parquet_paths(location: Location) -> list[str] | None:
    """The paths that ``location`` names, or None if it is a catalog table or a DataFrame."""
    if isinstance(location, DataFrame):
        return None
    if isinstance(location, str):
        return [location] if "/" in location else None
    return list(location)


def read_parts(
    spark: SparkSession, location: Location, schema: StructType | None = None
) -> list[DataFrame]:
    """Read each path in ``location`` as a separate DataFrame, so their partition layouts can differ."""
    paths = parquet_paths(location)
    if paths is None:
        return [location if isinstance(location, DataFrame) else spark.table(location)]
    return [spark.read.load(path, "parquet", schema) for path in paths]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).select().to(schema).limit(0)


def read_as_stored(spark: SparkSession, location: Location) -> DataFrame:
    """Read the table at ``location`` with its stored schema."""
    return pool(read_parts(spark, location))


def read_with_schema(
    spark: SparkSession, location: Location, schema: StructType
) -> DataFrame:
    """Read only the ``schema`` columns from ``location``, matched by name. An empty path list returns no rows."""
    dfs = read_parts(spark, location, schema)
    # The reader appends discovered partition columns even when given an explicit schema.
    return (
        pool(df.to(schema.toNullable()) for df in dfs)
        if dfs
        else empty_dataframe(spark, schema)
    )


@dataclass(frozen=True)
class Inputs:
    """Reads the tables in ``locations`` by role with their declared schemas, e.g. ``inputs["reviews"]``.

    ``column_types`` overrides the declared types of the given columns in every table that contains them.
    """

    spark: SparkSession
    locations: Mapping[str, Location]
    column_types: Mapping[str, DataType] = field(default_factory=dict)

    def __getitem__(self, role: str) -> DataFrame:
        return read_with_schema(
            self.spark,
            self.locations[role],
            override_types(SCHEMAS[role], self.column_types),
        )

    def spread(self, role: str) -> DataFrame:
        """Read a table for expensive per-row processing, repartitioning it if it would underutilize the cores."""
        return spread(self[role])

    def check(self, *roles: str) -> None:
        """Raise ``SchemaMismatch`` if a table does not match its declared schema.

        A missing column would otherwise be read as nulls, which a sync would propagate to every customer.
        """
        stored_dfs = run_concurrently(
            self.spark,
            *(
                partial(read_as_stored, self.spark, self.locations[role])
                for role in roles
            ),
        )
        for role, df in zip(roles, stored_dfs):
            check_schema(
                role, df.schema, override_types(SCHEMAS[role], self.column_types)
            )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a stored table's DataFrame if its partition count is below half the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
