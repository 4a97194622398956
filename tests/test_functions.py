"""Tests for the time and value column expressions."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from attrsync.functions import times
from attrsync.functions.values import (
    flag_to_text,
    to_json_scalar,
    override_if_different,
)
from tests.support import to_multiset, make_df, utc

VALID_DATES = {
    "2024-03-01": "2024-03-01",
    "2024-3-1": "2024-03-01",
    "2024-12-9 10:00:00": "2024-12-09 10:00",
    "2024-02-29T23:59:59": "2024-02-29 23:59:59",
    "2024-03-10 02:30:00": "2024-03-10 02:30",
    "2024-03-01 10:00:00.5": "2024-03-01 10:00:00.5",
    "2024-03-01 10:00:00.000001 UTC": "2024-03-01 10:00:00.000001",
    "2024-03-01T10:00:00Z": "2024-03-01 10:00",
    "2024-03-01T01:00:00+02:00": "2024-02-29 23:00",
    "2023-12-31 23:00:00.25-13:30": "2024-01-01 12:30:00.25",
}
INVALID_DATES = [
    None,
    "",
    "n/a",
    "2024",
    "2024-03",
    "10:00:00",
    "2023-02-29",
    "2024-13-01",
    "0000-00-00 00:00:00",
    "0000-01-01",
    "2024-03-01Z",
    "2024-03-01 10:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01 10:00:00.1234567",
    "2024-03-01 10:00:00 CET",
    "2024-03-01 10:00:00+99:00",
    " 2024-03-01",
    "2024-03-01\n",
    "２０２４-03-01",
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/St_Johns"])
def test_parse_timestamp_accepts_only_complete_valid_dates(
    spark, configured, session_zone
):
    configured({"spark.sql.session.timeZone": session_zone})
    df = make_df(
        spark, "text string", [(text,) for text in [*VALID_DATES, *INVALID_DATES]]
    )
    expected = [(text, utc(ts)) for text, ts in VALID_DATES.items()] + [
        (text, None) for text in INVALID_DATES
    ]
    assert to_multiset(df.select("text", times.parse_timestamp("text"))) == to_multiset(
        expected
    )


def test_pushdown_filter_keeps_rows_at_cutoff(spark):
    df = make_df(
        spark,
        "text string, moment timestamp",
        [(text, utc(ts)) for text, ts in VALID_DATES.items()],
    )
    assert df.filter(
        times.pushdown_filter_since("text", F.col("moment"))
    ).count() == len(VALID_DATES)
    assert df.filter(
        times.pushdown_filter_since(
            "text", times.add_interval("moment", timedelta(days=400))
        )
    ).isEmpty()


def test_local_date_and_hour_respect_daylight_saving_time(spark):
    timestamps = [
        "2024-01-15 03:30",
        "2024-07-15 02:30",
        "2024-07-15 03:30",
        "2024-07-15 22:00",
        "1969-12-31 22:59:59",
    ]
    df = make_df(spark, "t timestamp", [(utc(ts),) for ts in timestamps])
    local_df = df.select(
        times.local_date("t", "Europe/Amsterdam"),
        times.local_hour("t", "Europe/Amsterdam"),
    )
    expected_dates = [
        date(2024, 1, 15),
        date(2024, 7, 15),
        date(2024, 7, 15),
        date(2024, 7, 16),
        date(1969, 12, 31),
    ]
    assert to_multiset(local_df) == to_multiset(
        list(zip(expected_dates, [4, 4, 5, 0, 23]))
    )


def test_in_utc_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.in_utc(datetime(2024, 1, 1))


def test_flag_to_text_maps_null_to_false(spark):
    df = make_df(spark, "flag boolean", [(True,), (False,), (None,)])
    assert to_multiset(df.select("flag", flag_to_text("flag"))) == to_multiset(
        [(True, "TRUE"), (False, "FALSE"), (None, "FALSE")]
    )


def test_override_keeps_old_value_when_either_value_is_null(spark):
    df = make_df(spark, "old int, new int", [(1, 2), (3, None), (None, 4)])
    assert to_multiset(df.select(override_if_different(df.old, df.new))) == to_multiset(
        [(2,), (3,), (None,)]
    )


def test_to_json_scalar_round_trips_strings(spark):
    strings = ["[]", "]x[", "", '"\\\n\t\x00', "é\U0001f600", "null", None]
    df = make_df(spark, "text string", [(text,) for text in strings]).select(
        "text", to_json_scalar("text")
    )
    assert [json.loads(encoded) for _, encoded in df.collect()] == strings
