"""Run user-supplied SQL as a data source."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from attrsync.functions.times import in_utc
from attrsync.sources.inputs import Location, read_as_stored

RUN_TIME_PARAMETER = "run_time"


def find_referenced_tables(statement: str, table_names: Iterable[str]) -> list[str]:
    """Return the ``table_names`` that ``statement`` references as named parameters."""
    parameter_names = set(re.findall(r":(\w+)", statement))
    return [name for name in table_names if name in parameter_names]


def run_statement(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, Location],
    run_time: datetime,
) -> DataFrame:
    """Run a parameterized Spark SQL query, which may contain CTEs and nested subqueries.

    ``tables`` maps parameter names to Parquet paths or catalog tables. The statement references them as
    ``IDENTIFIER(:name)`` and the run time as ``timestamp(:run_time)``. All values are bound as parameters, which
    prevents SQL injection through configuration.
    """
    if RUN_TIME_PARAMETER in tables:
        raise ValueError(
            f"the parameter name {RUN_TIME_PARAMETER!r} is taken by the run time"
        )
    views = {name: f"attrsync_{uuid.uuid4().hex}" for name in tables}
    try:
        for name, view in views.items():
            read_as_stored(spark, tables[name]).createTempView(view)
        # Bind a string with a UTC offset: Spark binds timestamps in local time, which is ambiguous when DST ends.
        return spark.sql(
            statement, args={**views, RUN_TIME_PARAMETER: in_utc(run_time).isoformat()}
        )
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
