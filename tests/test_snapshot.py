"""Tests for snapshots, change detection and reconciliation, using synthetic rows and hand-computed results."""

import pytest

from attrsync.columns import WALLET
from attrsync.functions.times import DAY
from attrsync.operators.rowsets import upsert
from attrsync.plans.changes import (
    get_changed_or_conflicting_rows,
    get_changed_rows,
    get_full_refresh_rows,
)
from attrsync.plans.eligibility import Eligibility
from attrsync.plans.quality import KeyViolation, find_key_violations
from attrsync.plans.reconcile import ReconcileHour, reconcile
from attrsync.plans.series import SnapshotSeries
from attrsync.plans.snapshot import Sources, snapshot
from attrsync.sources.schemas import CUSTOMER_SCHEMA, SchemaMismatch
from tests.support import to_multiset, make_df, utc, values

NOW = utc("2024-03-10 12:00")
LONG_AGO = utc("2024-01-01")

ACCOUNTS = [
    ("BETR_a", "w01", "A", LONG_AGO, True, True),
    ("xBETRb", "w02", "B", utc("2024-03-09 23:59:59"), None, False),
    ("BETR_c", "w03", "C", LONG_AGO, False, None),
    ("BETR_signed_up_today", "w04", "D", utc("2024-03-10"), False, False),
    ("betr_lower_case", "w05", "E", LONG_AGO, False, False),
    ("BETR_erased", "w06", "deleted:gdpr", LONG_AGO, False, False),
    ("BETR_nameless", "w07", None, LONG_AGO, False, False),
    ("BETR_unknown", "w08", "H", LONG_AGO, False, False),
    ("BETR_no_wallet", None, "I", LONG_AGO, False, False),
    *[("BETR_twice", "w10", "J", LONG_AGO, False, False)] * 2,
    ("BETR_k", "w11", "K", LONG_AGO, False, False),
]
KNOWN_CUSTOMERS = [
    (wallet,)
    for wallet in (
        "w01",
        "w01",
        "w02",
        "w03",
        "w04",
        "w05",
        "w06",
        "w07",
        "w10",
        "w11",
        None,
    )
]
REVIEWS = [
    ("BETR_a", "OLD", "e1", utc("2024-03-01")),
    ("BETR_a", "NEW", "e1", utc("2024-03-05")),
    ("BETR_a", "UNDATED", "e1", None),
    ("BETR_c", "OLD", "e1", utc("2024-03-01")),
    ("BETR_c", None, "e2", utc("2024-03-05")),
    ("BETR_k", "G2", "e1", utc("2024-03-05")),
    ("BETR_k", "G1", "e1", utc("2024-03-05")),
]
BONUSES = [
    *[("BETR_a", "two spellings", "2024-03-01", "2024-04-01", 0)] * 2,
    ("BETR_a", "two spellings", "2024-03-01 00:00:00", "2024-04-01", None),
    ("BETR_a", "claimed", "2024-03-01", "2024-04-01", 0),
    ("BETR_a", "claimed", "2024-03-01", "2024-04-01", 1),
    ("xBETRb", "starts now", "2024-03-10 12:00:00", "2024-04-01", 0),
    ("xBETRb", "ends now", "2024-03-01", "2024-03-10 12:00:00", 0),
    ("xBETRb", "unreadable", "2024", "2024-04-01", 0),
    ("BETR_c", "claim expired", "2024-03-01", "2024-04-01", 0),
    ("BETR_c", "claim expired", "2024-03-01", "2024-03-02", 1),
]
SNAPSHOT = [
    ("w01", "TRUE", True, 2, "NEW"),
    ("w02", "FALSE", False, 0, "-"),
    ("w03", "FALSE", None, 1, "-"),
    *[("w10", "FALSE", False, 0, "-")] * 2,
    ("w11", "FALSE", False, 0, "G1"),
]
STATE = [
    ("w01", "TRUE", True, 1, "NEW"),
    ("w02", "FALSE", False, 0, "-"),
    ("w03", "FALSE", None, 1, "-"),
    ("w10", "TRUE", False, 0, "-"),
    ("w99", "FALSE", False, 0, "-"),
]


@pytest.fixture(scope="module")
def sources(spark):
    return Sources(
        *(
            make_df(spark, *table)
            for table in zip(
                Sources._fields, (ACCOUNTS, KNOWN_CUSTOMERS, REVIEWS, BONUSES)
            )
        )
    )


def test_snapshot(sources):
    assert to_multiset(snapshot(sources, NOW)) == to_multiset(SNAPSHOT)


def test_brand_and_erasure_marker_are_configurable(sources):
    assert values(
        snapshot(sources, NOW, Eligibility(("betr", "_erased", "_a"), "A")), WALLET
    ) == ["w05", "w06"]
    assert snapshot(sources, NOW, Eligibility(("B%",))).isEmpty()


def test_snapshot_series_matches_individual_snapshots(sources):
    snapshot_times = [NOW - 9 * DAY, NOW, NOW + DAY]
    series = SnapshotSeries.derive(sources, snapshot_times).materialized()
    attributes = ("email_type", "number_of_unclaimed_active_bonuses")
    for as_of in snapshot_times:
        assert to_multiset(series.at(as_of, attributes)) == to_multiset(
            snapshot(sources, as_of, attributes=attributes)
        )


def test_no_changes_are_detected_after_upsert(spark):
    current_df = make_df(spark, CUSTOMER_SCHEMA, SNAPSHOT)
    state_df = make_df(spark, CUSTOMER_SCHEMA, STATE)
    changes_df = get_changed_rows(
        current_df, state_df.select(*reversed(state_df.columns))
    )
    assert values(changes_df, WALLET) == ["w01", "w10", "w11"]
    updated_state_df = upsert(state_df, changes_df, [WALLET])
    assert to_multiset(updated_state_df) == to_multiset([*set(SNAPSHOT), STATE[-1]])
    assert get_changed_rows(current_df, updated_state_df).isEmpty()


def test_full_refresh_resends_unchanged_rows_and_excludes_duplicate_wallets(spark):
    refresh_df = get_full_refresh_rows(make_df(spark, CUSTOMER_SCHEMA, SNAPSHOT))
    assert to_multiset(refresh_df) == to_multiset(
        [(*row, "database") for row in SNAPSHOT if row[0] != "w10"]
    )


def test_rows_with_ambiguous_or_null_wallet_are_flagged_as_conflicts(spark):
    rows = [STATE[0], SNAPSHOT[0], (None, "TRUE", True, 0, "-")]
    flagged_df = get_changed_or_conflicting_rows(
        make_df(spark, CUSTOMER_SCHEMA, rows), make_df(spark, CUSTOMER_SCHEMA, STATE)
    )
    assert to_multiset(flagged_df) == to_multiset([(*row, True) for row in rows])


def test_reconcile(spark):
    feed = [
        ("w01", "FALSE", None, 5, "NEW"),
        ("w02", "FALSE", False, 0, "X"),
        ("w02", "FALSE", False, 0, "Y"),
        *[("w03", "FALSE", True, 1, "-")] * 2,
        ("w50", "TRUE", True, 9, "Z"),
    ]
    reconciled_df = reconcile(
        make_df(spark, CUSTOMER_SCHEMA, STATE), make_df(spark, CUSTOMER_SCHEMA, feed)
    )
    assert to_multiset(reconciled_df) == to_multiset(
        [("w01", "FALSE", True, 5, "NEW"), feed[1], feed[2], *STATE[2:]]
    )


@pytest.mark.parametrize(
    ("moment", "due"),
    [
        ("2024-01-15 03:30", True),
        ("2024-07-15 02:30", True),
        ("2024-07-15 03:30", False),
    ],
)
def test_reconcile_hour_uses_local_time(moment, due):
    assert ReconcileHour().includes(utc(moment)) is due


def test_strict_key_check_raises_on_conflicts_but_not_exact_duplicates(spark):
    duplicates_df = make_df(spark, CUSTOMER_SCHEMA, SNAPSHOT)
    conflicts_df = make_df(spark, CUSTOMER_SCHEMA, SNAPSHOT + STATE)
    assert to_multiset(
        find_key_violations({"snapshot": duplicates_df}, strict=True)
    ) == to_multiset([("snapshot", "w10", "repeat", 2, 1)])
    with pytest.raises(KeyViolation, match="2 conflict in state"):
        find_key_violations({"state": conflicts_df}, strict=True)
    with pytest.raises(SchemaMismatch):
        find_key_violations({"state": duplicates_df.drop("group_type")})
