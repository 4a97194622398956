"""Tests for building and parsing request bodies."""

import json

from attrsync.crm import archive
from attrsync.crm.payloads import Payload
from attrsync.crm.protocol import RequestFormat
from attrsync.sources.schemas import CUSTOMER_SCHEMA
from tests.support import to_multiset, make_df

FIELDS = [
    "DO_NOT_ALLOW_BONUS",
    "HAS_REACHED_ANY_LIMIT",
    "NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES",
    "UR_PLAYERS",
]


def customer(wallet, *attributes):
    return {
        "CustomerID": wallet,
        "Attributes": [
            {"RealFieldName": name, "Value": value} for name, value in attributes
        ],
    }


def make_envelope(*customers, callback="https://example.invalid/callback"):
    return {"CustomerNewAttributesValuesList": list(customers), "CallbackURL": callback}


def collect_request_bodies(payload):
    return [
        json.loads(request.body)
        for request in payload.requests().orderBy("batch_id").collect()
    ]


def make_request_archive(spark, bodies):
    return make_df(
        spark,
        "request_archive",
        [(request_id, None, body) for request_id, body in enumerate(bodies)],
    )


def test_request_body_preserves_order_types_and_nulls(spark):
    rows = [("w3", "FALSE", None, 1, 'a"\n'), ("w1", "TRUE", True, 2, "NEW")]
    expected = [
        make_envelope(
            *(customer(row[0], *zip(FIELDS, row[1:])) for row in sorted(rows))
        )
    ]
    for unique_wallets in (False, True):
        assert (
            collect_request_bodies(
                Payload.of(
                    make_df(spark, CUSTOMER_SCHEMA, rows), unique_wallets=unique_wallets
                )
            )
            == expected
        )


def test_groups_rows_with_same_wallet_into_one_customer(spark):
    df = make_df(
        spark,
        "wallet_username string, n bigint",
        [("w", 10), ("w", None), ("w", 9), ("w", 9), (None, 1)],
    )
    assert collect_request_bodies(Payload.of(df)) == [
        make_envelope(customer("w", ("n", 9), ("n", 9), ("n", 10), ("n", None)))
    ]


def test_field_names_limit_and_callback_are_configurable(spark):
    df = make_df(
        spark,
        "extra int, wallet_username string, n int",
        [(0, wallet, 1) for wallet in "abc"],
    )
    a, b, c = (customer(wallet, ('"N"', 1), ("extra", 0)) for wallet in "abc")
    request_format = RequestFormat({"n": '"N"'}, limit=2, callback_url="back")
    assert collect_request_bodies(Payload.of(df, request_format)) == [
        make_envelope(a, b, callback="back"),
        make_envelope(c, callback="back"),
    ]


def test_parsing_distinguishes_json_value_types(spark):
    cases = [
        ("7", "string"),
        (7, "integer"),
        (-(10**38), "integer"),
        (True, "boolean"),
        ("null", "string"),
        (None, "null"),
    ]
    body = json.dumps(
        make_envelope(
            customer("wé", *(("f", value) for value, _ in cases)) | {"other": [{}]}
        ),
        indent=2,
    )
    attributes_df = archive.explode_attributes(
        archive.parse_bodies(make_request_archive(spark, [body]))
    )
    texts = ["7", "7", str(-(10**38)), "true", "null", None]
    expected = [
        ("wé", position, value_type, text)
        for position, ((_, value_type), text) in enumerate(zip(cases, texts))
    ]
    assert to_multiset(
        attributes_df.select("customer_id", "attribute_pos", "value_type", "value_text")
    ) == to_multiset(expected)


def test_malformed_bodies_are_flagged_unreadable(spark):
    valid = json.dumps(make_envelope(customer("w", ("f", 1))))
    # Bodies deliberately corrupted for the test.
    malformed = [
        None,
        "",
        "null",
        "{}",
        f"[{valid}]",
        valid[:-1],
        valid + valid,
        f"{valid},{valid}",
        f"{valid}]",
        f"{valid} x",
    ]
    malformed += [
        f'{valid},{{"_seal":0}}]',
        valid.replace('"', "'"),
        valid.replace("CustomerID", "customerid"),
    ]
    malformed += [
        valid.replace(": 1}", f": {value}}}")
        for value in ("1.0", "11111111111111111111.0", "1e2", "01", "NaN", "[]", "{}")
    ]
    malformed += [
        valid.replace(', "Value": 1', ""),
        valid.replace('"w"', "5"),
        valid.replace('"f"', "null"),
    ]
    malformed += [
        valid.replace("{", '{"CustomerNewAttributesValuesList": [null}], ', 1)
    ]
    invalid_entries = [
        None,
        1,
        [],
        {"CustomerID": "w"},
        *({"CustomerID": "w", "Attributes": a} for a in ("", {}, [None], [1])),
    ]
    malformed += [
        json.dumps(make_envelope(customer("fine"), entry)) for entry in invalid_entries
    ]
    parsed_df = archive.parse_bodies(make_request_archive(spark, [*malformed, valid]))
    assert [
        request.body
        for request in parsed_df.filter("readable").select("body").collect()
    ] == [valid]
    assert archive.get_malformed_requests(parsed_df).count() == len(malformed)


def test_validation_reports_first_failed_rule(spark):
    valid_entry = customer("a", ("UR_PLAYERS", "-"))
    unknown_field_entry = customer("b", ("status", "database"))
    cases = {
        "empty": make_envelope(callback=None),
        "too_large": make_envelope(valid_entry, valid_entry, unknown_field_entry),
        "repeated_customer": make_envelope(valid_entry, valid_entry, callback=""),
        "no_callback": make_envelope(unknown_field_entry, callback=1),
        "unknown_field": make_envelope(valid_entry, unknown_field_entry),
        "ok": make_envelope(valid_entry),
    }
    validated_df = archive.validate(
        make_request_archive(spark, map(json.dumps, cases.values())),
        RequestFormat(limit=2),
    )
    assert to_multiset(validated_df.select("request_id", "verdict")) == to_multiset(
        list(enumerate(cases))
    )
