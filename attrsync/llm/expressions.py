"""Column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of non-whitespace characters. On the JVM, ``\S`` excludes only space and U+0009 to U+000D.
WORD_PATTERN = r"\S+"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def wrap_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unwrap_row(df: DataFrame, extra_cols: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and add ``extra_cols``, replacing any columns with the same name."""
    row = F.col("row")
    for name, value in extra_cols.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def null_to_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: str | Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def url_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)
