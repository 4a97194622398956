"""Load a table losslessly through CSV staging files."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from attrsync.sources.tables import Table

# Characters that are percent-encoded in staged strings. Line breaks prevent parallel reads of a large file,
# backslashes can collide with the null marker, and CSV readers drop NUL and the byte order mark.
_ESCAPES = (
    ("%", "%25"),
    ("\\", "%5C"),
    ("\n", "%0A"),
    ("\r", "%0D"),
    ("\0", "%00"),
    ("\ufeff", "%EF%BB%BF"),
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
# Spark writes only millisecond precision by default. The reader parses this format without extra options.
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_staged(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files to a new directory."""
    escaped = _replace_in_string_columns(df, _ESCAPES)
    escaped.write.options(**_CSV_OPTIONS).csv(
        path, quoteAll=True, timestampFormat=_TIMESTAMP_FORMAT
    )


def read_staged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read staged CSV files. A header mismatch or malformed record fails the read instead of producing nulls."""
    staged = spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, mode="FAILFAST", enforceSchema=False
    )
    return _replace_in_string_columns(
        staged, [(escaped, raw) for raw, escaped in reversed(_ESCAPES)]
    )


def load_through_csv(df: DataFrame, target: Table, mode: str, staging_dir: str) -> None:
    """Stage ``df`` as CSV under ``staging_dir``, then load it into ``target`` in ``replace`` or ``append`` mode.

    A failed load raises an exception and leaves the target unchanged.
    """
    writers = {"replace": target.replace, "append": target.append}
    if mode not in writers:
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    path = f"{staging_dir}/{uuid.uuid4().hex}"
    write_staged(df.select(*target.schema.names), path)
    writers[mode](read_staged(df.sparkSession, path, target.schema))


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_columns = {
        name: F.col(name) for name, data_type in df.dtypes if data_type == "string"
    }
    for old, new in replacements:
        string_columns = {
            name: F.replace(column, F.lit(old), F.lit(new))
            for name, column in string_columns.items()
        }
    return df.withColumns(string_columns)
