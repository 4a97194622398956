"""Small test cases with hand-computed results, covering each job's boundary conditions and tie-breaking rules."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from attrsync.columns import LIMIT_REACHED, GROUP_TYPE, UNCLAIMED_BONUS_COUNT
from attrsync.crm.protocol import FIELD_NAMES
from attrsync.functions.times import DAY, HOUR
from attrsync.jobs.catalog import get_all_jobs
from attrsync.sources.schemas import SCHEMAS
from tests.support import to_multiset, utc, write_tables

NOON = utc("2024-04-10 12:00")
MIDNIGHT = utc("2024-04-10")
LONG_AGO = utc("2024-01-01")
TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
BARRED_FIELD, LIMIT_FIELD, COUNT_FIELD, GROUP_FIELD = FIELD_NAMES.values()
EXAMPLES = {}


def example(job, expected, where="true", **tables):
    EXAMPLES[job] = tables, where, expected


def account(
    wallet, username=None, name="Ann", signup=LONG_AGO, barred=None, at_limit=None
):
    return username or f"BETR_{wallet}", wallet, name, signup, barred, at_limit


def known(*wallets):
    return [(wallet,) for wallet in wallets]


def row(wallet, bonuses=0, group="-", barred="FALSE", at_limit=None):
    return wallet, barred, at_limit, bonuses, group


def logged(wallet, logged_at, **attributes):
    return *row(wallet, **attributes), None, logged_at


def make_receipt(
    request_id, sent_at, status, wallets=(), run_time=NOON, elapsed_ms=None
):
    return request_id, run_time, sent_at, list(wallets), status, elapsed_ms


def body(*customers):
    entries = [
        {
            "CustomerID": wallet,
            "Attributes": [
                {"RealFieldName": name, "Value": value} for name, value in attributes
            ],
        }
        for wallet, *attributes in customers
    ]
    payload = {
        "CustomerNewAttributesValuesList": entries,
        "CallbackURL": "https://example.invalid/callback",
    }
    return json.dumps(payload, separators=(",", ":"))


example(
    "sync_new_attribute",
    [(*row("a", group="G"), "A", True), (*row("b"), None, False)],
    user_accounts=[account("a"), account("b")],
    known_customers=known("a", "b"),
    reviews=[("BETR_a", "G", email, NOON) for email in (None, "a", "A")],
    sync_state=[row("a", group="G"), row("b")],
)
example(
    "multi_brand_snapshot",
    [("BETR", *row("a"), 0), ("KZNO", *row("a"), 0)],
    user_accounts=[account("a", "KZNO_BETR")] * 2 + [account("b", "ltqa")],
    known_customers=known("a", "b"),
)
example(
    "snapshot_backfill",
    [
        (NOON - 2 * DAY, *row("a", 1)),
        (NOON - DAY, *row("a", 0, "ON TIME")),
        (NOON, *row("a", 0, "ON TIME")),
    ],
    user_accounts=[account("a", signup=utc("2024-04-07"))],
    known_customers=known("a"),
    reviews=[
        ("BETR_a", "UNDATED"),
        ("BETR_a", "ON TIME", None, NOON - DAY),
        ("BETR_a", "LATE", None, NOON + TICK),
    ],
    bonuses=[("BETR_a", "t", "2024-04-01", "2024-04-09 12:00:00")],
)
example(
    "eligibility_verdicts",
    [
        ("betr", "a", "other_brand"),
        *(
            ("BETR_a", "a", verdict)
            for verdict in (
                "erased",
                "no_name",
                "no_signup_date",
                "too_new",
                "eligible",
            )
        ),
        ("BETR_A", "A", "unknown_to_crm"),
    ],
    user_accounts=[
        account("a", "betr", name="deleted:gdpr"),
        *(account("a", name=name, signup=None) for name in ("deleted:gdpr", None, "")),
        *(account("a", signup=signup) for signup in (MIDNIGHT, MIDNIGHT - TICK)),
        account("A"),
    ],
    known_customers=known("a", "a"),
)
example(
    "held_back_customers",
    [("a", 2, LIMIT_REACHED)],
    user_accounts=[
        account("a"),
        account("a", "BETR_2", barred=False, at_limit=False),
        account("b"),
        account("b", "BETR_3"),
    ],
    known_customers=known("a", "b"),
)
example(
    "near_miss_wallets",
    [("A", " A", 2)],
    user_accounts=[account("A"), account("B"), account("C", "KZNO")],
    known_customers=known("a", " A", "B", "b", "c"),
)
example(
    "departed_customers",
    [
        ("gone", "no_account", 2),
        ("erased", "erased", 1),
        ("stranger", "unknown_to_crm", 1),
        ("new", "other", 1),
    ],
    user_accounts=[
        account("erased", name="deleted:gdpr"),
        account("stranger"),
        account("new", signup=MIDNIGHT),
    ]
    + [account("shared", name="deleted:gdpr"), account("shared")],
    known_customers=known("new", "shared"),
    sync_state=[
        row(wallet)
        for wallet in ("gone", "gone", "erased", "stranger", "new", "shared", None)
    ],
)
example(
    "due_for_resync",
    [("BETR_a", True, False, True, False), ("BETR_c", False, False, False, True)],
    user_accounts=[
        account("a"),
        account("b", signup=MIDNIGHT),
        account("c", signup=MIDNIGHT - DAY),
    ],
    reviews=[("BETR_a", None, None, NOON - DAY), ("BETR_b", None, None, NOON + TICK)],
    bonuses=[
        ("BETR_a", "t", "2024-04-09 11:59:59", "2024-04-10 12:00:00", 1),
        ("BETR_b", "t", "2024-04-10", "n/a"),
    ],
)
example(
    "audience_sizes",
    [
        (5, None, None, None, 2, 1),
        (5, None, True, None, 1, 0),
        (7, None, None, None, 2, 1),
    ],
    where="rolled_up IN (5, 7)",
    user_accounts=[account("a"), account("a", "BETR_2", at_limit=True), account("b")],
    known_customers=known("a", "b"),
    bonuses=[("BETR_a", "t", "2024-04-01", "2024-05-01")],
)
example(
    "linked_accounts",
    [
        ("B", "B", 3, 2),
        ("a", "B", 3, 2),
        ("c", "B", 3, 2),
        ("u", "u", 1, 0),
        ("x", "x", 1, 0),
    ],
    user_accounts=[
        ("u", "c"),
        ("u", "a"),
        ("v", "a"),
        ("v", "B"),
        (None, "u"),
        (None, "x"),
        ("v", None),
    ],
)
CHANGE_DETECTION_TABLES = {
    "user_accounts": [
        account("changed"),
        account("new"),
        account("new"),
        account("same"),
        account("torn"),
    ],
    "known_customers": known("changed", "new", "same", "torn"),
    "sync_state": [
        row("changed", at_limit=True),
        row("same"),
        row("torn", 1),
        row("torn", 2),
        row(None),
    ],
}
example(
    "attribute_changes",
    [("changed", LIMIT_REACHED, "true", None, False)]
    + [
        ("new", name, None, value, True)
        for name, value in zip(FIELD_NAMES, ("FALSE", None, "0", "-"))
    ],
    **CHANGE_DETECTION_TABLES,
)
example("run_counts", [(5, 5, 3, 3, 1, 3, 1)], **CHANGE_DETECTION_TABLES)
example(
    "sparse_requests",
    [
        (
            0,
            2,
            5,
            body(
                ("changed", (LIMIT_FIELD, None)),
                ("new", *zip(FIELD_NAMES.values(), row("new")[1:])),
            ),
        )
    ],
    **CHANGE_DETECTION_TABLES,
)
example(
    "reconcile_report",
    [
        (UNCLAIMED_BONUS_COUNT, *outcome_counts)
        for outcome_counts in (
            ("same", 2, 1),
            ("overridden", 2, 1),
            ("feed_null", 1, 1),
            ("state_null", 1, 1),
            ("no_feed_row", 1, 0),
        )
    ],
    where=f"attribute = '{UNCLAIMED_BONUS_COUNT}'",
    sync_state=[row("a", 1), row("a", 1), row("b", None), row(None)],
    daily_feed=[
        row("a", 1),
        row("a", 1),
        row("a", 2),
        row("b", None),
        row("b", 3),
        row(None),
    ],
)
example(
    "state_daily_mismatch",
    [(*row("a"), "state"), (*row("A"), "daily")],
    sync_state=[row("a"), (*row(None), "database"), row("twice"), row("twice")],
    daily_feed=[row("A"), row(None)],
)
example(
    "state_log_drift",
    [("a", NOON, "different", 1, 0), ("b", NOON, "missing_in_state", 1, 0)],
    audit_log=[logged("a", NOON, bonuses=n) for n in (0, 1, 1)]
    + [
        logged("b", NOON),
        logged("c", NOON),
        logged("c", NOON - TICK, bonuses=9),
    ],
    sync_state=[row("a"), row("c"), row("unlogged")],
)
example(
    "crm_state_drift",
    [("drifted", GROUP_TYPE, "-", None)],
    request_archive=[
        (
            1,
            NOON,
            body(
                ("sparse", (GROUP_FIELD, "-")),
                ("superseded", (GROUP_FIELD, "OLD")),
                ("drifted", (GROUP_FIELD, None)),
            ),
        )
    ],
    receipts=[
        make_receipt(1, NOON, 200, ["sparse", "superseded", "drifted"]),
        make_receipt(2, NOON + TICK, 202, ["superseded"]),
        make_receipt(3, NOON + TICK, 500, ["drifted"]),
    ],
    sync_state=[row("sparse"), row("superseded"), row("drifted")],
)
example(
    "restore_state_from_log",
    [(*row("a", at_limit=True), NOON - 7 * DAY, True), (*row("b"), LONG_AGO, False)],
    audit_log=[logged("a", NOON - 7 * DAY, at_limit=flag) for flag in (None, True)]
    + [logged("b", LONG_AGO), logged("b", NOON - 7 * DAY + TICK, bonuses=1)],
    sync_state=[row("a"), row("b")],
)
example(
    "source_quality_report",
    [("known_customers", "playerid", 7, 2, 2, 4, 3)],
    where="row_count > 0",
    known_customers=known("a", "a ", "a ", "", "a\t", None, None),
)
example(
    "orphan_source_rows",
    [("U", 2, 1), (None, 0, 1)],
    user_accounts=[("u",), (None,)],
    reviews=[("u",), ("U",), ("U",)],
    bonuses=[("U",), (None,)],
)
example(
    "unpivot_attributes",
    [
        (None, BARRED_FIELD, "FALSE", "string"),
        (None, LIMIT_FIELD, "false", "boolean"),
        (None, COUNT_FIELD, "-3", "integer"),
    ]
    + [(None, GROUP_FIELD, "", "string"), (None, "status", None, "null")],
    sync_state=[row(None, -3, "", at_limit=False)],
)
example(
    "replay_failed_requests",
    [(0, 2, body(("a", ("stray", 10**40)), ("c", (GROUP_FIELD, None))))],
    request_archive=[
        (9, NOON - TICK, body(("a", ("older run", 1)))),
        (
            1,
            NOON,
            body(
                ("a", ("lesser request", 1)),
                ("b", (GROUP_FIELD, "-")),
                ("c", (GROUP_FIELD, None)),
            ),
        ),
        (2, NOON, body(("a", ("earlier place", 1)), ("a", ("stray", 10**40)))),
    ],
    receipts=[
        make_receipt(5, NOON, 202, ["b"]),
        make_receipt(6, NOON, 200, ["c"], NOON - TICK),
        make_receipt(7, NOON, 201, ["a"]),
    ],
)
example(
    "crm_view_from_requests",
    [
        ("a", None, True, 2**63 - 1, "RETRIED", NOON + HOUR),
        ("b", None, None, None, "LAST", NOON),
    ],
    request_archive=[
        (1, LONG_AGO, body(("a", (GROUP_FIELD, "RETRIED"), (BARRED_FIELD, 10**20)))),
        (
            2,
            NOON,
            body(
                ("a", *zip(FIELD_NAMES.values(), ("TRUE", True, 2**63 - 1, "NEW"))),
                ("b", (GROUP_FIELD, "X")),
            ),
        ),
        (
            3,
            NOON,
            body(
                ("b", (GROUP_FIELD, "Y")),
                ("b", (GROUP_FIELD, "Z"), (GROUP_FIELD, "LAST")),
                ("c", ("status", "")),
            ),
        ),
        (4, NOON, body(("a", (GROUP_FIELD, "FAILED")))),
    ],
    receipts=[
        make_receipt(1, LONG_AGO, 200),
        make_receipt(1, NOON + HOUR, 202),
        make_receipt(2, NOON, 200),
        make_receipt(3, NOON, 200),
        make_receipt(4, NOON + DAY, 204),
    ],
)
example(
    "request_outcomes",
    [(1, 4, 3, 201, "error", NOON)],
    receipts=[make_receipt(1, NOON, 202)] * 2
    + [make_receipt(1, NOON + TICK, status) for status in (None, 500, 201)],
)
example(
    "delivery_health",
    [(NOON, 3, 1, 2, 1, 0.5, 4, 2, 7)],
    receipts=[
        make_receipt(1, NOON, 500, ["a", None]),
        make_receipt(1, NOON + 2 * SECOND, 200, ["a"], elapsed_ms=7),
    ]
    + [
        make_receipt(request_id, NOON + 4 * SECOND - TICK, None, ["b"])
        for request_id in (2, 3, 3)
    ],
)
example(
    "lost_updates",
    [("a", NOON, "failed", NOON - 2 * HOUR, 2), ("b", NOON, "no_receipt", None, 1)],
    audit_log=[logged("a", NOON - hours_ago * HOUR) for hours_ago in range(4)]
    + [logged("b", NOON), logged("c", NOON)],
    receipts=[
        make_receipt(1, NOON, 200, "ab", NOON - 2 * HOUR),
        make_receipt(2, NOON, None, "ac"),
        make_receipt(3, NOON, 202, "c"),
    ],
)
example(
    "stale_overwrites",
    [("a", NOON - HOUR, NOON, NOON + TICK)],
    receipts=[make_receipt(2, NOON, 200, "abc")]
    + [
        make_receipt(1, *attempt, NOON - HOUR)
        for attempt in (
            (NOON + TICK, 202, "a"),
            (NOON, 200, "b"),
            (NOON + TICK, 500, "c"),
        )
    ],
)
example(
    "delivery_outages",
    [(NOON, NOON + 2 * HOUR, 2), (NOON + 3 * HOUR, None, 1)],
    receipts=[
        make_receipt(1, NOON + hours * HOUR, status)
        for hours, status in (
            (0, 500),
            (0, 500),
            (1, None),
            (2, 202),
            (2, 500),
            (3, 204),
        )
    ],
)
example(
    "audit_log_retention",
    [
        logged("a", MIDNIGHT - 7 * DAY),
        *(logged("a", MIDNIGHT - 7 * DAY - TICK, bonuses=n) for n in (1, 2)),
    ],
    audit_log=[logged("a", LONG_AGO), logged("a", MIDNIGHT - 7 * DAY)]
    + [logged("a", MIDNIGHT - 7 * DAY - TICK, bonuses=n) for n in (1, 2, 2)],
)
SENDS = [
    logged("a", NOON + hours * HOUR, bonuses=n)
    for hours, n in ((0, 1), (1, 1), (1, 5), (2, 2), (3, 1), (3, 1))
]
example(
    "attribute_history",
    [
        ("a", 1, *row("a", 1)[1:], NOON, NOON + 2 * HOUR, 2),
        ("a", 2, *row("a", 2)[1:], NOON + 2 * HOUR, NOON + 3 * HOUR, 1),
        ("a", 3, *row("a", 1)[1:], NOON + 3 * HOUR, None, 1),
    ],
    audit_log=SENDS,
)
example(
    "resend_waste",
    [
        (NOON, 1, 1, 0, 0, 0),
        (NOON + HOUR, 2, 1, 0, 1, 0.5),
        *((NOON + hours * HOUR, 1, 0, 1, 0, 0) for hours in (2, 3)),
    ],
    audit_log=[*SENDS, logged("b", NOON + HOUR)],
)
example(
    "flapping_attributes",
    [("a", LIMIT_REACHED, 5, 3, NOON + 12 * HOUR)],
    audit_log=[
        logged(
            "a",
            NOON + 3 * step * HOUR + step // 5 * TICK,
            at_limit=step % 2 == 1 or None,
        )
        for step in range(6)
    ]
    + [logged("b", NOON + step * HOUR, bonuses=step % 2) for step in range(4)],
)
example(
    "missed_runs",
    [(NOON + HOUR, NOON + 3 * HOUR, 2, 2)],
    audit_log=[
        logged("a", NOON - HOUR),
        logged("a", NOON + HOUR - TICK),
        logged("a", NOON + 3 * HOUR),
        logged("A", NOON + 4 * HOUR - TICK),
    ],
)
example(
    "reconcile_hour_runs",
    [
        (utc("2024-03-30 03:30"), date(2024, 3, 30), 4, True, 2, 1),
        (utc("2024-03-31 03:00"), date(2024, 3, 31), 5, False, 1, 1),
        (utc("2024-03-31 22:00"), date(2024, 4, 1), 0, False, 1, 1),
    ],
    audit_log=[
        logged("a", utc(ts))
        for ts in (
            "2024-03-30 03:30",
            "2024-03-30 03:30",
            "2024-03-31 03:00",
            "2024-03-31 22:00",
        )
    ],
)
example(
    "active_grants",
    [
        ("u", None, "2024-04-01", 2, 0, NOON + DAY, 1),
        ("u", None, "2024-4-1", 1, 1, NOON + TICK, 1),
    ],
    bonuses=[
        ("u", None, "2024-04-01", "2024-04-10 12:00:00", 1),
        *[("u", None, "2024-04-01", "2024-04-10T17:00:00-19:00", 2)] * 2,
        ("u", None, "2024-4-1", "2024-04-10 12:00:00.000001", 1),
        ("u", None, "2024-04-11T07:00:00+19:00", "2099-01-01", 0),
    ],
)
example(
    "double_counted_grants",
    [
        ("BETR_a", "open", utc("2024-04-01"), 2, 2, 1),
        ("BETR_a", "claimed", utc("2024-04-01"), 2, 1, 1),
    ],
    user_accounts=[account("a"), account("a", "KZNO_a")],
    known_customers=known("a"),
    bonuses=[
        (
            username,
            tag,
            start,
            "2024-05-01",
            int(tag == "claimed" and start == "2024-4-1"),
        )
        for username in ("BETR_a", "KZNO_a")
        for tag in ("open", "claimed")
        for start in ("2024-04-01", "2024-4-1")
    ],
)
example(
    "bonus_count_timeline",
    [
        ("u", utc(f"2024-04-0{start}"), utc(f"2024-04-0{end}"), count)
        for start, end, count in ((1, 4, 1), (4, 5, 2), (5, 6, 1))
    ],
    bonuses=[
        ("u", tag, f"2024-04-0{start}", f"2024-04-0{end}", flag)
        for tag, start, end, flag in (
            ("a", 1, 3, 0),
            (None, 3, 5, 0),
            ("c", 2, 4, 1),
            ("c", 2, 6, 0),
            ("d", 8, 8, 0),
        )
    ],
)
example(
    "campaign_claim_rates",
    [
        (None, date(2024, 4, 1), 1, 1, 0, 0, 1, 0),
        (None, date(2024, 4, 8), 2, 1, 1, 1, 0, 0.5),
    ],
    bonuses=[
        ("u", None, "2024-04-08T01:59:59+02:00", "2024-04-10 12:00:00", 0),
        ("u", None, "2024-04-08", "n/a", 1),
        ("u", None, "2024-4-8", "2024-04-10 12:00:01", 0),
        ("u", None, "2024-04-10 12:00:00", "2099-01-01", 0),
    ],
)
example(
    "grants_while_blocked",
    [("u", None, "2024-04-10", "a", MIDNIGHT, True, False, False)],
    user_accounts=[("u", "a")],
    bonuses=[
        ("u", None, start)
        for start in ("2024-04-09 23:59:59", "2024-04-10", "2024-04-10 12:00:00")
    ],
    audit_log=[
        logged("a", MIDNIGHT, barred="TRUE"),
        logged("a", MIDNIGHT),
        logged("a", NOON),
    ],
)
example(
    "review_transitions",
    [("A", "-", 2, 1, 3.5, 3.5), ("-", "A", 1, 1, 1, 1)],
    reviews=[
        ("u", group, None, NOON + hours * HOUR)
        for hours, group in (
            (0, "A"),
            (0, None),
            (0, "a"),
            (1, "A"),
            (2, None),
            (3, "A"),
            (8, "-"),
        )
    ],
)
example(
    "review_sync_lag",
    [
        ("u", "a", NOON, "A", NOON, 0),
        ("u", "a", NOON + HOUR, "B", None, None),
        ("u", "a", NOON + 2 * HOUR, "-", NOON + 3 * HOUR - TICK, 3599),
    ],
    user_accounts=[("u", "a"), ("u", "unlogged")],
    reviews=[
        ("u", group, None, NOON + hours * HOUR)
        for hours, group in ((-1, "A"), (0, "A"), (1, "B"), (2, None), (3, "C"))
    ],
    audit_log=[
        logged("a", NOON, group="A"),
        logged("a", NOON + 2 * HOUR, group="B"),
        logged("a", NOON + 3 * HOUR - TICK),
    ],
)
example(
    "callback_outcomes",
    [(1, "a", MIDNIGHT, NOON, "applied"), (1, "b", MIDNIGHT, NOON, "rejected")]
    + [(2, "a", MIDNIGHT, MIDNIGHT, "failed"), (3, "a", MIDNIGHT, None, "unconfirmed")],
    receipts=[
        make_receipt(1, MIDNIGHT, 202, ["a", "b", "b", None]),
        make_receipt(4, MIDNIGHT, 200, "a"),
    ]
    + [
        make_receipt(request_id, sent_at, 202, "a")
        for request_id in (2, 3)
        for sent_at in (MIDNIGHT, NOON)
    ],
    callbacks=[
        (1, MIDNIGHT, False),
        (1, NOON, True, ["b", "A", None]),
        (2, MIDNIGHT, True),
        (2, MIDNIGHT, False),
        (2, NOON),
    ]
    + [(3, MIDNIGHT - TICK, True), (3, NOON + TICK, True), (4, NOON, False)],
)
example(
    "resend_unapplied_updates",
    [
        ("a", 1, "unconfirmed", "resent", 0, *row("a")[1:]),
        ("b", 1, "unconfirmed", "held_back", *[None] * 5),
        ("x", 1, "unconfirmed", "ineligible", *[None] * 5),
    ],
    user_accounts=[
        account("a"),
        account("b"),
        account("b", "BETR_2", barred=True),
        account("c"),
        account("d"),
    ],
    known_customers=known(*"abcd"),
    sync_state=[row("a")],
    receipts=[
        make_receipt(1, NOON - HOUR, 202, "abcdx"),
        make_receipt(1, NOON - HOUR, 200, "c"),
        make_receipt(2, NOON - HOUR + TICK, 202, "d"),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected jobs, keyed by name. Jobs run concurrently as one alone leaves most cores idle."""

    def run_job(job, input_dir):
        tables, where, _ = EXAMPLES[job]
        return to_multiset(
            get_all_jobs()[job](
                spark, write_tables(input_dir, **dict.fromkeys(SCHEMAS, []) | tables)
            ).filter(where)
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(run_job, job, tmp_path_factory.mktemp(job))
        for job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == to_multiset(EXAMPLES[job][2])
