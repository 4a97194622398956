"""Tests for syncs with custom SQL and value types, and for stores registered in the catalog."""

import json
import uuid
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from attrsync import (
    Connection,
    RequestFormat,
    StandInEndpoint,
    SyncSettings,
    SyncStore,
    run_sync,
)
from attrsync.crm.endpoints import cycle_status_codes
from attrsync.functions.times import HOUR
from attrsync.jobs.sync.queries import (
    sync_after_unanswered_request,
    sync_any_value_types,
)
from attrsync.sources.inputs import get_input_locations
from attrsync.sync.erasure import purge
from tests.support import to_multiset, make_df, utc, values, write_tables

NOON = utc("2024-04-10 12:00")


def attribute_values(entry):
    return [attribute["Value"] for attribute in entry["Attributes"]]


def test_sync_with_numeric_key_preserves_decimals_floats_and_dates(spark, tmp_path):
    customers = [
        (10, '{"CustomerID":', -0.1),
        (9, None, float("nan")),
        (2**62, "é", None),
    ]
    prices = [
        1.005,
        -2.675,
        float("nan"),
        1e15,
        None,
        999_999_999_999_999.9,
        999_999_999_999_999.9,
    ]
    orders = [(10, price, utc("2024-04-09 00:30")) for price in prices]
    input_dir = write_tables(tmp_path / "in", customer=customers, orders=orders)
    work_dir = str(tmp_path / "work")
    received = sync_any_value_types(spark, input_dir, work_dir=work_dir).collect()
    entries = {
        row.c_custkey: json.loads(row.entry, parse_float=Decimal) for row in received
    }
    assert all(entry["CustomerID"] == key for key, entry in entries.items())
    assert {key: attribute_values(entry) for key, entry in entries.items()} == {
        9: [None, None, 0, None, None],
        10: [
            '{"CustomerID":',
            Decimal("-0.1"),
            1,
            Decimal("1999999999999998.13"),
            "2024-04-09",
        ],
        2**62: ["é", None, None, None, None],
    }
    sync_any_value_types(spark, input_dir, work_dir=work_dir)
    assert values(spark.read.parquet(f"{work_dir}/receipts/*"), "customer_ids") == [
        ["9", "10", str(2**62)]
    ]


def test_custom_statement_supports_schema_evolution_and_catalog_names(spark, tmp_path):
    catalog_names = {
        table: f"default.{table}_{uuid.uuid4().hex}"
        for table in ("state", "changes", "log")
    }
    source_df = make_df(
        spark,
        "id int, position double, status date",
        [(1, 0.5, date(2024, 1, 2)), (2, 1.5), (3, 1.0), (3, 2.0)],
    )
    settings = SyncSettings(
        {"source": source_df},
        str(tmp_path / "a store"),
        Connection.to_stand_in(StandInEndpoint(cycle_status_codes(200, None))),
        statement="SELECT position, id FROM IDENTIFIER(:source)",
        key="id",
        names=catalog_names,
        request_format=RequestFormat(limit=1),
    )
    run_sync(spark, settings, NOON)
    assert to_multiset(spark.table(catalog_names["state"])) == to_multiset(
        [(1, 0.5, NOON)]
    )

    new_settings = replace(
        settings,
        statement="SELECT * FROM IDENTIFIER(:source)",
        connection=Connection.to_stand_in(),
    )
    run_sync(spark, new_settings, NOON + HOUR)
    expected = [(1, 0.5, date(2024, 1, 2), NOON + HOUR), (2, 1.5, None, NOON + HOUR)]
    assert to_multiset(spark.table(catalog_names["state"])) == to_multiset(expected)
    assert to_multiset(spark.table(catalog_names["log"])) == to_multiset(
        [(1, 0.5, None, NOON), *expected]
    )
    assert values(spark.table(catalog_names["changes"]), "id") == [1, 2]

    store = SyncStore(spark, new_settings)
    purge(make_df(spark, "id int", [(1,)]), store.tables(), "id")
    store.compact(NOON)
    assert (
        to_multiset(spark.table(catalog_names["state"]))
        == to_multiset(spark.table(catalog_names["log"]))
        == to_multiset(expected[1:])
    )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"statement": "SELECT 1 AS other"}, "no key column"),
        (
            {"statement": "SELECT 'w' AS wallet_username, 1 AS update_time"},
            "needs these column names",
        ),
        ({"key": "id"}, "needs a statement"),
        ({"names": {"state": "a; DROP TABLE b"}}, "not a table name"),
    ],
)
def test_rejects_invalid_settings(spark, tmp_path, options, message):
    with pytest.raises(ValueError, match=message):
        SyncStore(
            spark, SyncSettings({}, str(tmp_path), Connection.to_stand_in(), **options)
        )


def test_limit_column_type_is_configurable(spark, empty_data, tmp_path):
    columns = "username string, wallet_username string, name string, signup_date timestamp, bonuses_not_allowed boolean"
    accounts_df = make_df(
        spark,
        f"{columns}, has_reached_any_limit double",
        [("BETR", "w", "Ann", utc("2024-01-01"), None, 2.5)],
    )
    tables = get_input_locations(empty_data) | {
        "user_accounts": accounts_df,
        "known_customers": make_df(spark, "known_customers", [("w",)]),
    }
    endpoint = StandInEndpoint().keeping_requests(spark, str(tmp_path / "inbox"))
    types = {"has_reached_any_limit": "double"}
    run_sync(
        spark,
        SyncSettings(
            tables, str(tmp_path), Connection.to_stand_in(endpoint), column_types=types
        ),
        NOON,
    )
    (entry,) = json.loads(endpoint.received(spark).first().body)[
        "CustomerNewAttributesValuesList"
    ]
    assert attribute_values(entry) == ["FALSE", 2.5, 0, "-"]


def test_in_doubt_state_survives_rejection_missing_rows_and_conflicts_until_acknowledged(
    spark, tmp_path
):
    def make_snapshot_row(wallet, bonus_count, hour):
        return wallet, "FALSE", None, bonus_count, "-", NOON + hour * HOUR

    # Each run sends at most one request. Responses cycle through 200, no response, 429 and 202.
    feed = [
        ("w", 1, 0),
        ("w", 2, 1),
        ("w", 1, 2),
        ("x", 1, 3),
        ("w", 1, 4),
        ("w", 3, 4),
        ("x", 1, 5),
        ("x", 1, 6),
        ("w", 1, 7),
        ("w", 1, 8),
    ]
    input_dir = write_tables(
        tmp_path, sync_state=[], snapshot_feed=[make_snapshot_row(*row) for row in feed]
    )
    sent_df = (
        sync_after_unanswered_request(spark, input_dir)
        .filter("wallet_username = 'w'")
        .select("as_of", "reason", "status_code")
    )
    expected = [
        (0, "changed", 200),
        (1, "changed", None),
        (2, "in_doubt", 429),
        (7, "in_doubt", 202),
    ]
    assert to_multiset(sent_df) == to_multiset(
        [(NOON + hour * HOUR, reason, status) for hour, reason, status in expected]
    )
