"""Column expressions for converting, comparing and sorting attribute values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": f"{_MICROSECOND_FORMAT}XXX",
    "timestampNTZFormat": _MICROSECOND_FORMAT,
}


def flag_to_text(column: str) -> Column:
    """Convert a boolean column to 'TRUE' or 'FALSE'. Null becomes 'FALSE', as the CRM accepts no other value."""
    return F.when(F.col(column), "TRUE").otherwise("FALSE")


def override_if_different(old: Column, new: Column) -> Column:
    """Return ``new`` if both values are non-null, otherwise ``old``. Unlike ``coalesce``, this never fills a null."""
    return F.when(new != old, new).otherwise(old)


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~F.equal_null(left, right)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact for large numbers."""
    return F.call_function("div", dividend, F.lit(divisor))


def total(column: str) -> Column:
    """Sum ``column``, keeping its name and returning 0 for empty or all-null input."""
    return F.zeroifnull(F.sum(column)).alias(column)


def any_true(condition: Column | str) -> Column:
    """Return whether ``condition`` is true for any row in the group. The result is never null."""
    return F.coalesce(F.bool_or(condition), F.lit(False))


def first_matching_label(cases: Mapping[str, Column], default: str) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    result = F.lit(default)
    for label, condition in reversed(list(cases.items())):
        result = F.when(condition, label).otherwise(result)
    return result


def nulls_last(*columns: str) -> list[Column]:
    """Return sort key expressions that order by ``columns`` ascending, nulls last."""
    return [expr for column in columns for expr in (F.isnull(column), F.col(column))]


def newest_first(timestamp_col: str) -> list[Column]:
    """Return sort key expressions that order by ``timestamp_col`` descending, nulls last."""
    return [F.isnull(timestamp_col), F.negative(F.unix_micros(timestamp_col))]


def to_json_scalar(value: Column | str) -> Column:
    """Serialize a scalar or null to JSON. Dates and timestamps use ISO 8601, with zone-aware timestamps in UTC.

    ``to_json`` only accepts complex types, so the value is wrapped in an array and the brackets are then trimmed.
    This is safe because no JSON scalar starts or ends with a bracket.
    """
    return F.btrim(F.to_json(F.array(value), _JSON_TIMESTAMP_OPTIONS), F.lit("[]"))
