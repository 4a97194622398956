"""Helpers to build small test tables and compare results as multisets of rows."""

from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from attrsync.sources.schemas import SCHEMAS


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples, null-padding short rows. ``schema`` is a StructType, DDL or input table name."""
    if isinstance(schema, str):
        schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(folder, **tables):
    """Write each list of tuples to Parquet as the named input table, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(SCHEMAS[table_name], rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def to_multiset(table):
    """Convert a DataFrame, Arrow table or list to a Counter of rows. Float columns keep nine significant digits."""
    if isinstance(table, list):
        return Counter(table)
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return Counter(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value


def values(df, column):
    """Collect one column as a sorted list, with nulls last."""
    return sorted(
        df.select(column).toArrow()[0].to_pylist(),
        key=lambda value: (value is None, value),
    )


def query_duckdb(folder, query):
    """Run a DuckDB query against the input tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that is incremented for every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_groups_per_task(df):
    """Execute ``df`` and return the highest average number of groups per task among its post-shuffle aggregates."""

    def collect_groups_per_task(node):
        """Return groups per task for each aggregate in the subtree, and the task count if ``node`` is post-shuffle."""
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return collect_groups_per_task(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        child_stats = [
            collect_groups_per_task(node.children().apply(i))
            for i in range(node.children().size())
        ]
        averages = [avg for avgs, _ in child_stats for avg in avgs]
        num_tasks = sum(count for _, count in child_stats)
        if name == "Exchange":
            num_tasks = node.numPartitions()
        elif name == "AQEShuffleRead":
            num_tasks = node.partitionSpecs().size()
        elif name == "HashAggregate" and num_tasks:
            averages.append(node.longMetric("numOutputRows").value() / num_tasks)
        return averages, num_tasks

    df.collect()
    return max(collect_groups_per_task(df._jdf.queryExecution().executedPlan())[0])
