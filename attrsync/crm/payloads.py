"""Serialize customer rows into CRM requests.

An attribute list mixes strings, booleans and numbers, but a Spark array has a single element type. Each value is
therefore JSON-encoded according to its own type and the fragments are concatenated, all inside the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from attrsync.columns import WALLET
from attrsync.crm.protocol import (
    ATTRIBUTE_LIST,
    CALLBACK_URL,
    CUSTOMER_ID,
    CUSTOMER_LIST,
    FIELD_NAME,
    VALUE,
    RequestFormat,
)
from attrsync.functions.values import to_json_scalar
from attrsync.operators.batching import assign_batches
from attrsync.plans.changes import attribute_changed, get_attribute_columns

# Maps supported Spark type names to CRM value types.
_VALUE_TYPES = {
    **dict.fromkeys(
        ("string", "char", "varchar", "date", "timestamp", "timestamp_ntz", "binary"),
        "string",
    ),
    **dict.fromkeys(("byte", "short", "integer", "long"), "integer"),
    **dict.fromkeys(("decimal", "float", "double"), "number"),
    "boolean": "boolean",
}


class _Field(NamedTuple):
    """An attribute column with its CRM field name and value type."""

    column: str
    name: str
    kind: str

    def entry(self, value: Column) -> Column:
        """Serialize one attribute list entry as JSON. Nulls are sent explicitly, never omitted."""
        if self.kind == "number":
            # JSON does not support NaN or infinity.
            value = F.when(F.abs(value.cast("double")) < float("inf"), value)
        encoded = (
            to_json_scalar(value)
            if self.kind == "string"
            else F.coalesce(value.cast("string"), F.lit("null"))
        )
        return _json_object({FIELD_NAME: F.lit(json.dumps(self.name)), VALUE: encoded})


@dataclass(frozen=True)
class Payload:
    """Customers to send, one row per wallet, and the expression that serializes their attribute lists as JSON.

    The JSON is ten times the size of the row, so serialization is deferred until the rows are sorted into batches.
    """

    customers: DataFrame
    attributes: Column
    request_format: RequestFormat
    key: str = WALLET

    @classmethod
    def of(
        cls,
        df: DataFrame,
        request_format: RequestFormat = RequestFormat(),
        unique_wallets: bool = False,
        key: str = WALLET,
    ) -> Payload:
        """Build a payload from all columns. ``unique_wallets`` assumes unique, non-null keys to avoid two shuffles."""
        fields = _fields(df.schema, request_format, key)
        if unique_wallets:
            entries = (field.entry(F.col("_values")[field.column]) for field in fields)
            nested = df.select(
                key, F.struct(*get_attribute_columns(df, key)).alias("_values")
            )
            return cls(nested, _json_list(*entries), request_format, key)
        return cls(
            _collect_distinct_rows(df, key),
            _collected_attributes_to_json(fields),
            request_format,
            key,
        )

    def requests(self, presorted: bool = False, **totals: Column) -> DataFrame:
        """Build one row per request, with ``batch_id``, ``customer_count``, ``customer_ids`` and the JSON ``body``.

        Wallets are sorted ascending within and across evenly sized batches; empty input yields no requests. Each of
        ``totals`` is summed per request. ``presorted`` assumes that the customers were materialized in sorted order.
        """
        customer_json = _json_object(
            {CUSTOMER_ID: to_json_scalar(self.key), ATTRIBUTE_LIST: self.attributes}
        )
        member = F.struct(
            "position",
            F.col(self.key).cast("string").alias("id"),
            customer_json.alias("json"),
        )
        batches = (
            assign_batches(
                self.customers, self.key, self.request_format.limit, presorted=presorted
            )
            .withColumn("member", member)
            .groupBy("batch_id")
            .agg(
                F.sort_array(F.collect_list("member")).alias("members"),
                *(F.sum(value).alias(name) for name, value in totals.items()),
            )
        )
        callback_json = F.lit(json.dumps(self.request_format.callback_url))
        return batches.select(
            "batch_id",
            F.size("members").cast("long").alias("customer_count"),
            *totals,
            F.col("members.id").alias("customer_ids"),
            _json_object(
                {
                    CUSTOMER_LIST: _json_list(F.col("members.json")),
                    CALLBACK_URL: callback_json,
                }
            ).alias("body"),
        )


def build_sparse_requests(
    changes: DataFrame, request_format: RequestFormat = RequestFormat()
) -> DataFrame:
    """Build requests with only the attributes that differ between ``old`` and ``new``, plus an ``attribute_count``."""
    fields = _fields(changes.schema["new"].dataType, request_format)
    change_flags = {field: attribute_changed(field.column) for field in fields}
    entries = (
        F.when(is_changed, field.entry(F.col(f"new.{field.column}")))
        for field, is_changed in change_flags.items()
    )
    attribute_count = sum(
        is_changed.cast("int") for is_changed in change_flags.values()
    )
    return Payload(changes, _json_list(*entries), request_format).requests(
        attribute_count=attribute_count
    )


def long_rows(
    customers: DataFrame, request_format: RequestFormat = RequestFormat()
) -> DataFrame:
    """Unpivot each customer row into one row per attribute, with its CRM field name, string value and value type."""
    entries = [
        F.struct(
            F.lit(name).alias(FIELD_NAME),
            F.col(column).cast("string").alias(VALUE),
            F.when(F.isnull(column), "null").otherwise(value_type).alias("value_type"),
        )
        for column, name, value_type in _fields(customers.schema, request_format)
    ]
    return customers.select(
        F.col(WALLET).alias(CUSTOMER_ID), F.inline(F.array(*entries))
    )


def build_attribute_lists(
    customers: DataFrame, request_format: RequestFormat = RequestFormat()
) -> DataFrame:
    """Serialize each wallet's attributes as a JSON array.

    A wallet with multiple rows gets one entry per row and field, grouped by field and sorted ascending, nulls last.
    """
    fields = _fields(customers.schema, request_format)
    return _collect_distinct_rows(customers).select(
        F.col(WALLET).alias(CUSTOMER_ID),
        (F.col("row_count") * len(fields)).alias("attribute_count"),
        _collected_attributes_to_json(fields).alias(ATTRIBUTE_LIST),
    )


def _fields(
    schema: StructType, request_format: RequestFormat, key: str = WALLET
) -> list[_Field]:
    types = {
        field.name: field.dataType.typeName() for field in schema if field.name != key
    }
    if unsupported := [
        f"{column} ({type_name})"
        for column, type_name in types.items()
        if type_name not in _VALUE_TYPES
    ]:
        raise TypeError(f"the CRM takes only scalars, not {', '.join(unsupported)}")
    return [
        _Field(column, name, _VALUE_TYPES[types[column]])
        for column, name in request_format.fields_for(types).items()
    ]


def _collect_distinct_rows(customers: DataFrame, key: str = WALLET) -> DataFrame:
    """Collect each wallet's distinct rows into ``variants``. Duplicates are counted first to avoid collecting them."""
    distinct_rows = (
        customers.dropna(subset=key)
        .groupBy(*customers.columns)
        .agg(F.count("*").alias("_copies"))
    )
    return distinct_rows.groupBy(key).agg(
        F.collect_list(
            F.struct(*get_attribute_columns(customers, key), "_copies")
        ).alias("variants"),
        F.sum("_copies").alias("row_count"),
    )


def _collected_attributes_to_json(fields: Sequence[_Field]) -> Column:
    def build_sorted_entries(field: _Field) -> Column:
        def to_sort_key(row: Column) -> Column:
            value = row[field.column]
            return F.struct(
                F.isnull(value),
                value.alias("value"),
                row["_copies"].cast("int").alias("copies"),
            )

        def repeat_entry(item: Column) -> Column:
            return F.concat_ws(
                ",", F.array_repeat(field.entry(item["value"]), item["copies"])
            )

        return F.transform(
            F.sort_array(F.transform("variants", to_sort_key)), repeat_entry
        )

    # Fast path: nearly every wallet has a single row, which serializes several times faster without array functions.
    first_row = F.get("variants", 0)
    single_row_json = _json_list(
        *(field.entry(first_row[field.column]) for field in fields)
    )
    return F.when(F.col("row_count") == 1, single_row_json).otherwise(
        _json_list(*map(build_sorted_entries, fields))
    )


def _json_object(members: Mapping[str, Column]) -> Column:
    fragments = []
    for index, (key, value) in enumerate(members.items()):
        prefix = "," if index else "{"
        fragments += [F.lit(f"{prefix}{json.dumps(key)}:"), value]
    return F.concat(*fragments, F.lit("}"))


def _json_list(*elements: Column) -> Column:
    """Build a JSON array from JSON strings or arrays of JSON strings, skipping SQL nulls."""
    return F.concat(F.lit("["), F.concat_ws(",", *elements), F.lit("]"))
