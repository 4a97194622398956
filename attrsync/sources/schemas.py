"""Declared schemas of the input tables. All columns are nullable and tables may contain duplicate rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from attrsync.columns import (
    LIMIT_REACHED,
    ATTRIBUTES,
    BONUSES_NOT_ALLOWED,
    GROUP_TYPE,
    UNCLAIMED_BONUS_COUNT,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampType()

# Data types of all supported snapshot attributes.
ATTRIBUTE_TYPES = {
    BONUSES_NOT_ALLOWED: TEXT,
    LIMIT_REACHED: FLAG,
    UNCLAIMED_BONUS_COUNT: LONG,
    GROUP_TYPE: TEXT,
    "email_type": TEXT,
}

# Maps a declared type to the stored types that convert to it losslessly.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "timestamp": ("timestamp_ntz",),
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable ``columns``, appended to the fields of ``base`` if given."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def override_types(schema: StructType, overrides: Mapping[str, DataType]) -> StructType:
    """Return a nullable copy of ``schema`` with the column types in ``overrides`` applied."""
    return build_schema(
        **{field.name: overrides.get(field.name, field.dataType) for field in schema}
    )


def customer_schema(attributes: Sequence[str] = ATTRIBUTES) -> StructType:
    """Build a schema with the wallet column followed by ``attributes``."""
    return build_schema(
        wallet_username=TEXT, **{name: ATTRIBUTE_TYPES[name] for name in attributes}
    )


def check_schema(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaMismatch`` on missing columns or incompatible types, ignoring order, case and extra columns."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name.lower())
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected and actual not in _COMPATIBLE_TYPES.get(expected, ()):
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch(f"{table_name}: {'; '.join(errors)}")


CUSTOMER_SCHEMA = customer_schema()

SCHEMAS = {
    "user_accounts": build_schema(
        username=TEXT,
        wallet_username=TEXT,
        name=TEXT,
        signup_date=TIME,
        bonuses_not_allowed=FLAG,
        has_reached_any_limit=FLAG,
    ),
    "known_customers": build_schema(playerid=TEXT),
    "reviews": build_schema(
        username=TEXT, group_type=TEXT, email_type=TEXT, dwh_insert_timestamp=TIME
    ),
    "bonuses": build_schema(
        username=TEXT,
        tag_name=TEXT,
        insert_date=TEXT,
        expiration_date=TEXT,
        is_bonus_claimed=LONG,
    ),
    "sync_state": build_schema(CUSTOMER_SCHEMA, status=TEXT),
    "daily_feed": CUSTOMER_SCHEMA,
    "audit_log": build_schema(CUSTOMER_SCHEMA, status=TEXT, update_time=TIME),
    "snapshot_feed": build_schema(CUSTOMER_SCHEMA, as_of=TIME),
    "receipts": build_schema(
        request_id=LONG,
        run_time=TIME,
        sent_at=TIME,
        customer_ids=ArrayType(TEXT),
        status_code=INT,
        elapsed_ms=LONG,
        response=TEXT,
    ),
    "request_archive": build_schema(request_id=LONG, run_time=TIME, body=TEXT),
    "callbacks": build_schema(
        request_id=LONG, received_at=TIME, processed=FLAG, rejected_ids=ArrayType(TEXT)
    ),
    "customer": build_schema(c_custkey=LONG, c_name=TEXT, c_acctbal=DoubleType()),
    "orders": build_schema(o_custkey=LONG, o_totalprice=DoubleType(), o_orderdate=TIME),
}
