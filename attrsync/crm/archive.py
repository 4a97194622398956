"""Parse archived request bodies into rows, validate them against the CRM's rules, and reconstruct the CRM's state."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from attrsync.columns import ATTRIBUTES, CUSTOMER_COLUMNS, WALLET
from attrsync.crm.payloads import Payload
from attrsync.crm.protocol import (
    ATTRIBUTE_LIST,
    CALLBACK_URL,
    CUSTOMER_ID,
    CUSTOMER_LIST,
    FIELD_NAME,
    VALUE,
    RequestFormat,
)
from attrsync.crm.receipts import acknowledged_customers, is_acknowledged
from attrsync.functions.values import is_distinct_from, first_matching_label
from attrsync.operators.joins import lookup, not_matching
from attrsync.operators.rowsets import drop_non_unique_rows
from attrsync.sources.schemas import ATTRIBUTE_TYPES, TEXT, build_schema

# Parse leaves as variants: a string field would also accept numbers and objects, and conflate missing keys with nulls.
_LEAF_TYPE = VariantType()
_ATTRIBUTE_SCHEMA = build_schema(**{FIELD_NAME: _LEAF_TYPE, VALUE: _LEAF_TYPE})
_CUSTOMER_SCHEMA = build_schema(
    **{CUSTOMER_ID: _LEAF_TYPE, ATTRIBUTE_LIST: ArrayType(_ATTRIBUTE_SCHEMA)}
)
REQUEST_SCHEMA = build_schema(
    **{CUSTOMER_LIST: ArrayType(_CUSTOMER_SCHEMA), CALLBACK_URL: _LEAF_TYPE}
)

# Spark stops parsing after the first JSON value. To detect trailing content, each body is wrapped in a two-element
# array whose second element is a checksum of the body, which the body itself cannot forge.
_ENVELOPE_SCHEMA = build_schema(
    elements=ArrayType(build_schema(REQUEST_SCHEMA, _seal=TEXT)), malformed=TEXT
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": False,
    "allowNonNumericNumbers": False,
    "columnNameOfCorruptRecord": "malformed",
}
# A variant cannot distinguish a large integer from an equal decimal, and rounds integers over 38 digits. Large
# integers are therefore rewritten as strings with a random marker prefix before parsing. A quote after a letter
# always closes a string, so the pattern never matches inside one.
_LONG_INTEGER_PATTERN = r'"(?<=(?:Value|\\u00[0-9a-fA-F]{2}[alue]{0,4})")\s*+:\s*+(-?[1-9]\d{18,}+)(?![.eE])'
_INTEGER_MARKER = uuid.uuid4().hex


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse each ``body``, adding ``customers`` and ``callback`` columns and a ``readable`` flag.

    A body is readable if it is exactly one JSON object matching the request schema, with string IDs and field names
    and string, boolean, integer or null values. Other keys are ignored.
    """
    checksum = F.xxhash64("body").cast("string")
    body = F.regexp_replace("body", _LONG_INTEGER_PATTERN, f'":"{_INTEGER_MARKER}$1"')
    envelope = F.concat(
        F.lit('{"elements":['), body, F.lit(',{"_seal":"'), checksum, F.lit('"}]}')
    )
    # Wrap both expensive expressions in generators so that the optimizer cannot inline them at every reference.
    parsed = requests.select(
        "*",
        F.inline(
            F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
        ),
    )
    request = F.get("elements", 0)
    is_well_formed = (
        F.isnull("malformed")
        & (F.size("elements") == 2)
        & (F.get("elements", 1)["_seal"] == checksum)
    )
    is_readable = is_well_formed & F.forall(request[CUSTOMER_LIST], _is_valid_customer)
    return parsed.select(
        *requests.columns,
        request[CUSTOMER_LIST].alias("customers"),
        F.when(
            _is_string(request[CALLBACK_URL]), request[CALLBACK_URL].cast("string")
        ).alias("callback"),
        F.explode(F.array(F.coalesce(is_readable, F.lit(False)))).alias("readable"),
    )


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _variant_type(value: Column) -> Column:
    """Return a variant's type name, treating integers of any length as BIGINT."""
    return F.when(value.cast("string").startswith(_INTEGER_MARKER), "BIGINT").otherwise(
        F.schema_of_variant(value)
    )


def _variant_to_string(value: Column) -> Column:
    return F.substring_index(value.cast("string"), _INTEGER_MARKER, -1)


def _is_valid_customer(customer: Column) -> Column:
    def is_valid_attribute(entry: Column) -> Column:
        is_scalar = F.schema_of_variant(entry[VALUE]).isin(
            "STRING", "BOOLEAN", "VOID", "BIGINT"
        )
        return _is_string(entry[FIELD_NAME]) & is_scalar

    return _is_string(customer[CUSTOMER_ID]) & F.forall(
        customer[ATTRIBUTE_LIST], is_valid_attribute
    )


def _customer_ids() -> Column:
    return F.col(f"customers.{CUSTOMER_ID}").cast("array<string>")


def extract_customer_json(body_column: str) -> Column:
    """Extract each customer's raw JSON object from a compact request body built by this library."""
    customers_json = F.regexp_extract(
        body_column, rf'(?s)\A\{{"{CUSTOMER_LIST}":\[(.*)\],"{CALLBACK_URL}":', 1
    )
    # Quotes within strings are escaped, so this can only match between two customers.
    return F.split(customers_json, rf',(?=\{{"{CUSTOMER_ID}":)')


def summarize_bodies(requests: DataFrame) -> DataFrame:
    """Replace each ``body`` with its customer count and its first and last customer IDs."""
    ids = _customer_ids()
    return parse_bodies(requests).select(
        *(name for name in requests.columns if name != "body"),
        F.size(ids).cast("long").alias("customer_count"),
        F.try_element_at(ids, F.lit(1)).alias("first_customer"),
        F.try_element_at(ids, F.lit(-1)).alias("last_customer"),
    )


def customer_entries(parsed: DataFrame) -> DataFrame:
    """Explode readable requests into one row per customer, with its ``customer_pos`` and ``attributes``."""
    entries = parsed.filter("readable").select(
        "*", F.posexplode("customers").alias("customer_pos", "_customer")
    )
    flattened_columns = {
        "customer_id": F.col(f"_customer.{CUSTOMER_ID}").cast("string"),
        "attributes": F.col(f"_customer.{ATTRIBUTE_LIST}"),
    }
    return entries.withColumns(flattened_columns).drop(
        "body", "customers", "callback", "readable", "_customer"
    )


def explode_attributes(parsed: DataFrame) -> DataFrame:
    """Explode readable requests into one row per attribute, with its type and its value as a string."""
    entries = customer_entries(parsed).select(
        "*", F.posexplode("attributes").alias("attribute_pos", "_entry")
    )
    value = F.col(f"_entry.{VALUE}")
    variant_type = F.col("_kind")
    type_conditions = {
        "string": variant_type == "STRING",
        "boolean": variant_type == "BOOLEAN",
        "null": variant_type == "VOID",
    }
    flattened_columns = {
        "field_name": F.col(f"_entry.{FIELD_NAME}").cast("string"),
        "value_type": first_matching_label(type_conditions, "integer"),
        "value_text": _variant_to_string(value),
    }
    typed_entries = entries.withColumn("_kind", _variant_type(value))
    return typed_entries.withColumns(flattened_columns).drop(
        "attributes", "_entry", "_kind"
    )


def validate(
    archive: DataFrame, request_format: RequestFormat = RequestFormat()
) -> DataFrame:
    """Label each request with the first CRM rule that it violates, or 'ok' if it is valid."""
    known_fields = list(request_format.field_names.values())
    fields = F.flatten(f"customers.{ATTRIBUTE_LIST}")[FIELD_NAME].cast("array<string>")
    counts = {
        "customer_entries": F.size("customers"),
        "customers": F.size(F.array_distinct(_customer_ids())),
        "unknown_fields": F.size(
            F.filter(fields, lambda name: ~name.isin(known_fields))
        ),
    }
    with_counts = parse_bodies(archive).withColumns(
        {
            name: F.when(F.col("readable"), count.cast("long"))
            for name, count in counts.items()
        }
    )
    violations = {
        "unreadable": ~F.col("readable"),
        "empty": F.col("customer_entries") == 0,
        "too_large": F.col("customer_entries") > request_format.limit,
        "repeated_customer": F.col("customers") < F.col("customer_entries"),
        "no_callback": F.coalesce("callback", F.lit("")) == "",
        "unknown_field": F.col("unknown_fields") > 0,
    }
    return with_counts.select(
        "request_id", first_matching_label(violations, "ok").alias("verdict"), *counts
    )


def _get_latest_writes(
    archive: DataFrame, receipts: DataFrame, request_format: RequestFormat
) -> DataFrame:
    """Return ``value`` and ``applied_at`` of the latest acknowledged write, if any, per wallet and attribute."""
    applied_requests = (
        receipts.filter(is_acknowledged())
        .groupBy("request_id")
        .agg(F.max("sent_at").alias("applied_at"))
    )
    fields = request_format.fields_for(ATTRIBUTES)
    entries = customer_entries(
        parse_bodies(lookup(archive, applied_requests, ["request_id"], "inner"))
    )
    # Reverse the array so that array_position finds each field's last occurrence.
    entries = entries.withColumn("attributes", F.reverse("attributes"))
    entries = entries.withColumn(
        "names", F.col(f"attributes.{FIELD_NAME}").cast("array<string>")
    )

    def extract_write(column: str, field_name: str) -> Column:
        """Return a struct of the sort keys followed by the entry's last value for a field, or null if absent."""
        position = F.array_position("names", field_name)
        raw_value = F.get("attributes", (position - 1).cast("int"))[VALUE]
        data_type = ATTRIBUTE_TYPES[column]
        value = F.when(
            _variant_type(raw_value) == data_type.simpleString().upper(),
            _variant_to_string(raw_value).try_cast(data_type),
        )
        return F.when(
            position > 0,
            F.struct("applied_at", "request_id", "customer_pos", value.alias("value")),
        )

    writes = entries.select(
        F.col("customer_id").alias(WALLET),
        *(extract_write(column, name).alias(column) for column, name in fields.items()),
    )
    return writes.groupBy(WALLET).agg(
        *(F.max(column).alias(column) for column in ATTRIBUTES)
    )


def reconstruct_crm_state(
    archive: DataFrame,
    receipts: DataFrame,
    request_format: RequestFormat = RequestFormat(),
) -> DataFrame:
    """Reconstruct the CRM's state by applying the acknowledged requests in delivery order.

    The last write wins, even if it is a null or a late retry of an older request. Values of the wrong type become null.
    """
    crm_state = _get_latest_writes(archive, receipts, request_format).select(
        WALLET,
        *(F.col(f"{column}.value").alias(column) for column in ATTRIBUTES),
        F.greatest(*(f"{column}.applied_at" for column in ATTRIBUTES)).alias(
            "applied_at"
        ),
    )
    return crm_state.dropna(subset="applied_at")


def detect_state_drift(
    archive: DataFrame,
    receipts: DataFrame,
    state: DataFrame,
    request_format: RequestFormat = RequestFormat(),
) -> DataFrame:
    """Return the attributes whose CRM value, as established by the archive, differs from the state table.

    An attribute is skipped as unknown if no archived request set it or its wallet has a later acknowledged delivery.
    Wallets with conflicting state rows are excluded.
    """
    last_delivery = (
        acknowledged_customers(receipts)
        .groupBy(WALLET)
        .agg(F.max("sent_at").alias("last_delivery"))
    )
    crm_state = lookup(
        _get_latest_writes(archive, receipts, request_format), last_delivery, [WALLET]
    )
    expected_state = drop_non_unique_rows(
        state.select(*CUSTOMER_COLUMNS).distinct(), [WALLET]
    )
    joined = lookup(
        crm_state,
        expected_state.select(WALLET, F.struct(*ATTRIBUTES).alias("state")),
        [WALLET],
        "inner",
    )

    def diff_attribute(column: str) -> Column:
        state_value = F.col("state")[column]
        crm_value = F.col(column)["value"]
        applied_at = F.col(column)["applied_at"]
        mismatch = F.struct(
            F.lit(column).alias("attribute"),
            state_value.cast("string").alias("state_value"),
            crm_value.cast("string").alias("crm_value"),
        )
        return F.when(
            (applied_at >= F.coalesce("last_delivery", applied_at))
            & is_distinct_from(state_value, crm_value),
            mismatch,
        )

    return joined.select(
        WALLET, F.inline(F.array_compact(F.array(*map(diff_attribute, ATTRIBUTES))))
    )


def build_replay_requests(
    parsed: DataFrame,
    receipts: DataFrame,
    request_format: RequestFormat = RequestFormat(),
) -> DataFrame:
    """Build requests from each customer's latest archived entry, unless that run or a later one was acknowledged."""
    acknowledged = (
        acknowledged_customers(receipts)
        .groupBy(WALLET)
        .agg(F.max("run_time").alias("acknowledged_run"))
    )
    entries = customer_entries(parsed).withColumnRenamed("customer_id", WALLET)
    # An acknowledgement that covers the latest entry covers all older ones, so it is safe to filter before aggregating.
    pending = lookup(entries, acknowledged, [WALLET]).filter(
        "acknowledged_run IS NULL OR acknowledged_run < run_time"
    )
    latest_attributes = F.max_by(
        F.to_json("attributes"), F.struct("run_time", "request_id", "customer_pos")
    )
    restored_json = F.regexp_replace(
        "attributes", f'"{_INTEGER_MARKER}([-0-9]+)"', "$1"
    )
    return Payload(
        pending.groupBy(WALLET).agg(latest_attributes.alias("attributes")),
        restored_json,
        request_format,
    ).requests()


def drop_parsed_bodies(parsed: DataFrame) -> DataFrame:
    """Prepare parsed requests for storage, keeping the raw body only where parsing failed."""
    return parsed.withColumn("body", F.when(~F.col("readable"), F.col("body")))


def get_malformed_requests(parsed: DataFrame) -> DataFrame:
    """Return the requests with malformed bodies, as originally archived."""
    return parsed.filter("NOT readable").drop("customers", "callback", "readable")


def beyond_replay(parsed: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the unacknowledged requests that cannot be replayed because their bodies are malformed."""
    return not_matching(
        get_malformed_requests(parsed),
        receipts.filter(is_acknowledged()),
        ["request_id"],
    )
