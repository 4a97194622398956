"""Tests for request delivery: headers, rate limiting, timeouts, retries and receipts. No test opens a socket."""

import json
import os
import threading
from dataclasses import replace
from http.client import BadStatusLine
from itertools import pairwise
from types import SimpleNamespace
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from attrsync.columns import WALLET
from attrsync.crm.delivery import RECEIPT_SCHEMA, Delivery, DeliveryFailed
from attrsync.crm.endpoints import (
    Response,
    HttpEndpoint,
    Request,
    StandInEndpoint,
    cycle_status_codes,
)
from attrsync.crm.payloads import Payload
from attrsync.crm.protocol import RequestFormat
from attrsync.crm.sending import Connection, Sender, TimeSlotRateLimiter
from attrsync.sources.tables import Table
from tests.support import to_multiset, utc, values

# Dummy API key for tests.
API_KEY = "not-a-real-key"
NOW = utc("2024-04-10 12:00")


def send_one(post, **options):
    connection = Connection(
        SimpleNamespace(post=post), API_KEY, pause_seconds=0, **options
    )
    (receipt,) = Sender(connection, lane=0).send(0, ["w"], "{}", attempt=1)
    return receipt


@pytest.fixture
def payload(spark):
    df = spark.range(11).selectExpr(f"concat('wé', id) AS {WALLET}", "id AS n")
    return Payload.of(df, RequestFormat(limit=2), unique_wallets=True)


@pytest.fixture
def receipts(spark, tmp_path):
    return Table(spark, str(tmp_path / "receipts"), RECEIPT_SCHEMA)


def test_api_key_appears_only_in_request_header():
    captured_requests = []

    def echo_headers(request):
        captured_requests.append(request)
        return Response(401, json.dumps(request.headers))

    receipt = send_one(echo_headers)
    assert captured_requests[0].headers == {
        "Content-Type": "application/json",
        "Accept": "application/json",
        "X-API-KEY": API_KEY,
    }
    assert (
        API_KEY
        not in f"{receipt} {captured_requests} {Connection(StandInEndpoint(), API_KEY)}"
    )


def test_unresponsive_endpoint_times_out():
    release = threading.Event()
    receipt = send_one(lambda request: release.wait(30), timeout_seconds=0.05)
    release.set()
    assert receipt["status_code"] is None


def test_unexpected_endpoint_exception_propagates():
    with pytest.raises(ZeroDivisionError):
        send_one(lambda request: 1 / 0)


def test_http_endpoint_posts_body_and_malformed_response_has_no_status():
    endpoint = HttpEndpoint("https://crm.invalid:8443/add?v=2")
    request = Request(0, 1, '"é"', {"A": "b"}, 7)
    with mock.patch("attrsync.crm.endpoints.HTTPSConnection") as mock_https:
        connection = mock_https.return_value
        connection.getresponse.return_value = SimpleNamespace(
            status=302, read=lambda: b"moved"
        )
        assert endpoint.post(request) == (302, "moved")
        mock_https.assert_called_once_with("crm.invalid", 8443, timeout=7)
        connection.request.assert_called_once_with(
            "POST", "/add?v=2", '"é"'.encode(), {"A": "b"}
        )
        connection.getresponse.side_effect = BadStatusLine("")
        assert send_one(endpoint.post)["status_code"] is None
        assert connection.close.call_count == 2


@settings(database=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.floats(0, 60)), max_size=30))
def test_rate_limiter_enforces_minimum_interval_across_lanes(requests):
    limiters = [
        TimeSlotRateLimiter(lane, lanes=4, pause_seconds=2) for lane in range(4)
    ]
    start_times = sorted(
        limiters[lane].next_start(1.7e9 + offset) for lane, offset in requests
    )
    assert all(later - earlier >= 2 for earlier, later in pairwise(start_times))


def test_rate_limiter_skips_missed_time_slot(monkeypatch):
    clock, delays = SimpleNamespace(now=0.0), [1.5, 0]

    def fake_sleep(seconds):
        clock.now += seconds + delays.pop(0)

    monkeypatch.setattr(
        "attrsync.crm.sending.time",
        SimpleNamespace(time=lambda: clock.now, sleep=fake_sleep),
    )
    TimeSlotRateLimiter(lane=0, lanes=2, pause_seconds=2).wait()
    assert clock.now == pytest.approx(4.2)


def test_rate_limit_applies_across_tasks_and_waves(payload, receipts, monkeypatch):
    monkeypatch.setattr("attrsync.crm.delivery._REQUESTS_PER_TASK", 1)
    connection = Connection(StandInEndpoint(), API_KEY, pause_seconds=1, lanes=3)
    sent_at = values(
        Delivery(connection, receipts, NOW).post(payload.requests()), "sent_at"
    )
    assert len(sent_at) == 6
    assert (
        min(later - earlier for earlier, later in pairwise(sent_at)).total_seconds()
        >= 1
    )


def test_bodies_are_sent_once_unchanged_when_receipts_are_reread(
    spark, payload, receipts, tmp_path
):
    endpoint = StandInEndpoint(cycle_status_codes(200, None, 204)).keeping_requests(
        spark, str(tmp_path / "in box")
    )
    requests_df = payload.requests()
    receipts_df = Delivery(Connection.to_stand_in(endpoint), receipts, NOW).post(
        requests_df
    )
    assert values(receipts_df, "outcome") == ["error"] * 4 + ["success"] * 2
    assert (
        values(receipts.read(), "response")
        == ['{"status": 200}'] * 2 + ['{"status": 204}'] * 2 + [None] * 2
    )
    assert to_multiset(
        endpoint.received(spark).select("batch_id", "body")
    ) == to_multiset(requests_df.select("batch_id", "body"))


def test_task_retry_writes_one_receipt_per_request(spark, payload, receipts, tmp_path):
    def crash_on_first_attempt(request):
        if request.batch_id == 3 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return 200

    endpoint = StandInEndpoint(crash_on_first_attempt).keeping_requests(
        spark, str(tmp_path / "inbox")
    )
    receipts_df = Delivery(Connection.to_stand_in(endpoint), receipts, NOW).post(
        payload.requests()
    )
    assert to_multiset(receipts_df.select("batch_id", "outcome")) == to_multiset(
        [(batch_id, "success") for batch_id in range(6)]
    )
    assert values(endpoint.received(spark), "batch_id").count(3) == 2


def test_retries_with_exponential_backoff_until_success_or_max_attempts(
    payload, receipts, monkeypatch
):
    delays = []
    endpoint = StandInEndpoint(lambda request: 200 if request.attempt > 4 else 503)
    monkeypatch.setattr(
        "attrsync.crm.delivery.time", SimpleNamespace(sleep=delays.append)
    )
    connection = Connection(
        endpoint, API_KEY, pause_seconds=0, lanes=None, backoff_seconds=1
    )
    receipts_df = Delivery(connection, receipts, NOW).post_until_acknowledged(payload)
    assert values(receipts_df.filter("outcome = 'success'"), "attempt") == [
        5
    ] * 6 and delays == [1, 2, 4, 8]
    with pytest.raises(DeliveryFailed, match="2 times"):
        Delivery(
            replace(connection, give_up_after=2), receipts, NOW
        ).post_until_acknowledged(payload)
