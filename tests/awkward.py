"""Small synthetic input tables in which nearly every row is an edge case.

Values are drawn from tiny domains, so nulls, duplicates, ties, conflicts and boundary values often occur together.
"""

import json
import random
from datetime import timedelta

from attrsync.crm.protocol import FIELD_NAMES
from tests.support import utc

# The last two values sort differently by code point than by UTF-16 code unit.
WALLETS = [
    *(f"W{number}" for number in range(24)),
    "",
    " W1",
    "w1",
    'W"\\\n',
    "[W]",
    "Ｗ",
    "\U0001d416",
]
USERNAMES = [
    *(f"BETR_{number}" for number in range(24)),
    "xBETRx",
    "betr_1",
    "KZNO_1",
    "LTQA_BETR",
    "",
    "W1",
    None,
]
GROUPS = ["-", "WATCH", "watch", "WATCH ", "", "RÉV", "RE\u0301V", 'a,"b"\\\n', "null"]
NAMES = [
    "",
    "NULL",
    "\\N",
    ' a,"b" \r\n',
    "%0A",
    "\ufeff名",
    "Deleted:gdpr",
    "deleted:gdpr",
    None,
]
TIMES = [
    utc(text)
    for text in (
        "2023-12-31 23:59:59.999999",
        "2024-03-11 12:00",
        "2024-04-02 22:03",
        "2024-04-03 01:03",
        "2024-04-03 01:03:00.000001",
        "2024-04-05 12:00",
        "2024-04-09 00:00",
        "2024-04-09 12:00",
        "2024-04-09 23:59:59.999999",
        "2024-04-10 00:00",
        "2024-04-10 12:00",
        "2031-01-01",
    )
]
STARTS = [
    "2024-03-01",
    "2024-3-1",
    "2024-03-31 23:59:59.999999 UTC",
    "2024-04-03T00:00:00Z",
    "2024-04-08T23:00:00-13:00",
    "2024-04-10 12:00:00",
    "2024-04-10T13:59:59+02:00",
    "2024-04-11",
]
EXPIRIES = [
    *STARTS[3:],
    "2024-04-09T23:30:00-13:00",
    "2024-04-10 12:00:00.1",
    "2024-4-11 02:00:00",
    "2099-12-31",
]
INVALID_DATES = [
    None,
    "",
    "2024",
    "10:00:00",
    "2024-02-30",
    " 2024-03-01",
    "2024-03-01\n",
    "2024-05-01 24:00:00",
]
AMOUNTS = [0.0, -0.005, 1.005, 1e15, 1e-9, float("nan"), float("inf"), None]
RUN_TIMES = [
    *(
        utc(text)
        for text in ("2024-03-30 03:30", "2024-03-31 02:30", "2024-03-31 03:30")
    ),
    *(utc(text) for text in ("2024-04-03 00:00", "2024-04-03 12:00")),
    *(
        utc("2024-04-02 20:03") + timedelta(hours=hours)
        for hours in (0, 1, 2, 3, 4, 5, 8, 9, 10, 170)
    ),
]


def generate_edge_case_tables(seed):
    """Generate the rows of every input table, keyed by role."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_attributes(nullable):
        if rng.random() < 0.5:
            return "FALSE", False, 0, "-"
        nulls = [None] if nullable else []
        barred = pick(["TRUE", "FALSE", "true", *nulls])
        return (
            barred,
            pick([True, False, None]),
            pick([0, 2, 10, *nulls]),
            pick(GROUPS + nulls),
        )

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8)

    def make_account(username, wallet):
        name = pick(NAMES) if rng.random() < 0.6 else "Ann"
        signup_date = pick([*TIMES[:3], *TIMES, None])
        return (
            username,
            wallet,
            name,
            signup_date,
            pick([True, False, None]),
            pick([False, None, True]),
        )

    def make_review():
        return (
            pick(USERNAMES[10:]),
            pick([*GROUPS, None]),
            pick(["a", "b", None]),
            pick([*TIMES, None]),
        )

    def make_customer():
        return pick([*WALLETS, None]), *make_attributes(nullable=True)

    def make_bonus():
        start, expiry = (
            pick(dates if rng.random() < 0.9 else INVALID_DATES)
            for dates in (STARTS, EXPIRIES)
        )
        return (
            pick(USERNAMES[14:]),
            pick(["spins", "", None]),
            start,
            expiry,
            pick([0, 0, 1, 2, None]),
        )

    def make_log_entry():
        barred, at_limit, unclaimed, group = make_attributes(nullable=False)
        wallet = pick(WALLETS[:3] if rng.random() < 0.4 else WALLETS)
        return (
            wallet,
            barred,
            at_limit,
            unclaimed,
            group or None,
            pick(["database", None]),
            pick(RUN_TIMES),
        )

    def make_receipt():
        request_id = rng.randrange(60)
        run_time = (
            RUN_TIMES[request_id % len(RUN_TIMES)]
            if rng.random() < 0.9
            else pick(RUN_TIMES)
        )
        sent_at = run_time + timedelta(
            seconds=pick([-1, 0, 1.999999, 2, 4, 59, 60.5, 3599, 3600, 90_000])
        )
        wallets = rng.choices([*WALLETS, None], k=rng.randrange(6))
        return (
            request_id,
            run_time,
            sent_at,
            wallets,
            pick([200, 202, 201, 204, 500, None]),
            pick([5, 70, None]),
            None,
        )

    def make_callback():
        request_id, _, sent_at, wallets, *_ = make_receipt()
        return (
            request_id,
            sent_at,
            pick([True, True, False, None]),
            pick([wallets, WALLETS[::2], None]),
        )

    accounts = [make_account(*pair) for pair in zip(USERNAMES, reversed(WALLETS))]
    accounts += [
        make_account(pick(USERNAMES), pick([*WALLETS, None])) for _ in range(14)
    ]
    return {
        "user_accounts": add_duplicates(accounts),
        "known_customers": add_duplicates(
            [(wallet,) for wallet in [*WALLETS[2:], None]]
        ),
        "reviews": add_duplicates([make_review() for _ in range(150)]),
        "bonuses": add_duplicates([make_bonus() for _ in range(500)]),
        "sync_state": add_duplicates(
            [(*make_customer(), pick(["database", None])) for _ in range(40)]
        ),
        "daily_feed": add_duplicates([make_customer() for _ in range(50)]),
        "audit_log": add_duplicates([make_log_entry() for _ in range(250)]),
        "snapshot_feed": add_duplicates(
            [
                (pick(WALLETS), *make_attributes(False), pick(RUN_TIMES[5:9]))
                for _ in range(110)
            ]
        ),
        "receipts": add_duplicates([make_receipt() for _ in range(120)]),
        "request_archive": [
            (number, RUN_TIMES[number % len(RUN_TIMES)], _generate_request_body(rng))
            for number in range(5, 70)
        ],
        "callbacks": add_duplicates([make_callback() for _ in range(150)]),
        "customer": [(number, pick(NAMES), pick(AMOUNTS)) for number in range(12)],
        "orders": add_duplicates(
            [
                (pick([*range(9), None]), pick(AMOUNTS), pick([*TIMES, None]))
                for _ in range(40)
            ]
        ),
    }


def _generate_request_body(rng):
    """Generate a JSON request body. Some are deliberately corrupted."""
    pick = rng.choice

    def make_attribute():
        field = pick([*FIELD_NAMES.values(), "status"])
        return {
            "RealFieldName": field,
            "Value": pick([True, False, 0, -7, 2**40, None, "7", "true", *GROUPS[5:]]),
        }

    customers = [
        {
            "CustomerID": pick(WALLETS),
            "Attributes": [make_attribute() for _ in range(rng.randrange(6))],
        }
        for _ in range(rng.randrange(5))
    ]
    envelope = {"CallbackURL": pick(["https://example.invalid", "x", "x", "", None, 1])}
    body = json.dumps(
        envelope | {"CustomerNewAttributesValuesList": customers},
        ensure_ascii=pick([True, False]),
    )
    corrupted = [
        None,
        "",
        "[]",
        body[:-9],
        f"{body} x",
        body.replace("-7", "1.5"),
        body.replace("ID", "Id", 1),
    ]
    return body if rng.random() < 0.8 else pick(corrupted)
