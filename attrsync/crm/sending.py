"""Executor-side delivery: apply the rate limit, post each request and record a receipt."""

from __future__ import annotations

import json
import logging
import math
import threading
import time
from collections.abc import Iterator
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import UTC, datetime

from attrsync.crm.endpoints import Response, Endpoint, Request, StandInEndpoint
from attrsync.crm.protocol import (
    CUSTOMER_LIST,
    DEFAULT_PAUSE_SECONDS,
    REJECTED,
    build_request_headers,
)

logger = logging.getLogger(__name__)

# Each time slot is the configured pause plus margins for a late request start and for clock skew.
_LATE_START_SECONDS = 0.05
_CLOCK_SKEW_SECONDS = 0.05


@dataclass(frozen=True)
class Connection:
    """CRM connection, rate limit and retry settings.

    Across the whole job, requests start at least ``pause_seconds`` apart. ``lanes`` is the number of parallel sender
    tasks, so one slow response does not block the rest. Without a pause it may be None, leaving parallelism to Spark.

    When retrying until acknowledged, a round that delivers nothing is followed by an exponential backoff, which
    starts at ``backoff_seconds`` and doubles while the CRM stays down. Retries are unlimited unless
    ``give_up_after`` is set, in which case the run fails after that many consecutive failed rounds.
    """

    endpoint: Endpoint
    api_key: str = field(repr=False)
    pause_seconds: float = DEFAULT_PAUSE_SECONDS
    timeout_seconds: float = 30.0
    lanes: int | None = 4
    backoff_seconds: float = 5.0
    give_up_after: int | None = None

    def __post_init__(self) -> None:
        if (
            min(self.pause_seconds, self.backoff_seconds) < 0
            or self.timeout_seconds <= 0
        ):
            raise ValueError("no wait may be negative and the timeout must be positive")
        if self.lanes is None and self.pause_seconds:
            raise ValueError("a pause needs a fixed number of lanes")
        if self.lanes is not None and self.lanes < 1:
            raise ValueError("sending needs at least one lane")
        # Fail early: an HTTP client would leak an invalid key in its error message.
        if not (self.api_key.isascii() and self.api_key.isprintable()):
            raise ValueError("the API key holds characters that no header can")

    @classmethod
    def to_stand_in(cls, endpoint: StandInEndpoint = StandInEndpoint()) -> Connection:
        """Create a dry-run connection with a dummy API key and no rate limit or backoff."""
        return cls(
            endpoint,
            api_key="stand-in-key",
            pause_seconds=0,
            lanes=None,
            backoff_seconds=0,
        )


class TimeSlotRateLimiter:
    """Enforces a job-wide rate limit without coordination by assigning wall-clock time slots to lanes round-robin.

    The limit holds regardless of task start times and retries, as long as each lane has only one task at a time.
    """

    def __init__(self, lane: int, lanes: int, pause_seconds: float) -> None:
        self._lane, self._lanes = lane, lanes
        self._length = pause_seconds + _LATE_START_SECONDS + _CLOCK_SKEW_SECONDS
        self._last = -1

    def wait(self) -> None:
        """Sleep until the lane's next slot. Skip a missed slot, as a late request would be too close to the next."""
        while True:
            slot_start = self.next_start(time.time())
            time.sleep(max(slot_start - time.time(), 0))
            if time.time() - slot_start <= _LATE_START_SECONDS:
                return

    def next_start(self, now: float) -> float:
        """Reserve the lane's first unused slot at or after ``now`` and return its start time."""
        earliest_slot = max(math.ceil(now / self._length), self._last + 1)
        self._last = earliest_slot + (self._lane - earliest_slot) % self._lanes
        return self._last * self._length


class Sender:
    """Posts the requests of one lane and yields a receipt for each."""

    def __init__(
        self, connection: Connection, lane: int, split_rejected: bool = False
    ) -> None:
        self._connection = connection
        self._split_rejected = split_rejected
        self._turns = (
            TimeSlotRateLimiter(lane, connection.lanes, connection.pause_seconds)
            if connection.pause_seconds
            else None
        )

    def send(
        self, batch_id: int, customer_ids: list[str], body: str, attempt: int
    ) -> Iterator[dict]:
        """Post one request. If it is rejected and ``split_rejected`` is set, recursively bisect and resend it."""
        receipt = self._post(batch_id, body, attempt) | {"customer_ids": customer_ids}
        yield receipt
        if (
            self._split_rejected
            and receipt["status_code"] == REJECTED
            and len(customer_ids) > 1
        ):
            payload = json.loads(body)
            midpoint = math.ceil(len(customer_ids) / 2)
            for half in (slice(midpoint), slice(midpoint, None)):
                split_payload = payload | {CUSTOMER_LIST: payload[CUSTOMER_LIST][half]}
                split_body = json.dumps(
                    split_payload, ensure_ascii=False, separators=(",", ":")
                )
                yield from self.send(
                    batch_id, customer_ids[half], split_body, attempt + 1
                )

    def _post(self, batch_id: int, body: str, attempt: int) -> dict:
        connection = self._connection
        request = Request(
            batch_id,
            attempt,
            body,
            build_request_headers(connection.api_key),
            connection.timeout_seconds,
        )
        if self._turns:
            self._turns.wait()
        receipt = {
            "batch_id": batch_id,
            "attempt": attempt,
            "sent_at": datetime.now(UTC),
            "status_code": None,
        }
        start_time = time.monotonic()
        try:
            response = _post_with_timeout(connection.endpoint, request)
        except OSError as error:
            # Log only the exception type: the message could leak the request headers.
            logger.warning("batch %d got no answer: %s", batch_id, type(error).__name__)
            return receipt
        return receipt | {
            "status_code": response.status_code,
            "elapsed_ms": int((time.monotonic() - start_time) * 1000),
            # Redact the API key, since error pages often echo the request headers.
            "response": (
                response.text.replace(connection.api_key, "[API key]")
                if connection.api_key
                else response.text
            ),
        }


def _post_with_timeout(endpoint: Endpoint, request: Request) -> Response:
    """Post with a total timeout, raising ``TimeoutError`` on expiry. A socket timeout would reset on every byte."""
    future: Future[Response] = Future()

    def post() -> None:
        try:
            future.set_result(endpoint.post(request))
        except Exception as error:
            future.set_exception(error)

    threading.Thread(target=post, daemon=True).start()
    return future.result(request.timeout_seconds)
