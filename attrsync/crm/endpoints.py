"""An HTTP endpoint for the CRM and a stub endpoint for dry runs. Endpoints are called on the executors."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from typing import NamedTuple, Protocol
from urllib.parse import quote, urlsplit, urlunsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from attrsync.crm.protocol import SUCCESS
from attrsync.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class Request:
    """An outgoing request. ``attempt`` is 1-based."""

    batch_id: int
    attempt: int
    body: str = field(repr=False)
    headers: Mapping[str, str] = field(repr=False)
    timeout_seconds: float


class Response(NamedTuple):
    """The status code and body returned by an endpoint."""

    status_code: int
    text: str


class Endpoint(Protocol):
    """Interface for posting requests. Implementations must be picklable."""

    def post(self, request: Request) -> Response:
        """Send the request. Raises ``OSError`` if no response arrives within its timeout."""


@dataclass(frozen=True)
class HttpEndpoint:
    """Posts to ``url``. Redirects are not followed, to avoid leaking the API key to another URL."""

    url: str

    def __post_init__(self) -> None:
        parsed_url = urlsplit(self.url)
        if parsed_url.scheme not in ("http", "https") or not parsed_url.hostname:
            raise ValueError(f"not an HTTP address: {self.url!r}")

    def post(self, request: Request) -> Response:
        """Send the request and wait for the response."""
        parsed_url = urlsplit(self.url)
        connection_cls = (
            HTTPSConnection if parsed_url.scheme == "https" else HTTPConnection
        )
        target = urlunsplit(("", "", parsed_url.path or "/", parsed_url.query, ""))
        try:
            with closing(
                connection_cls(
                    parsed_url.hostname,
                    parsed_url.port,
                    timeout=request.timeout_seconds,
                )
            ) as connection:
                connection.request(
                    "POST", target, request.body.encode(), dict(request.headers)
                )
                response = connection.getresponse()
                return Response(
                    response.status, response.read().decode(errors="replace")
                )
        except HTTPException as error:
            raise ConnectionError(
                f"no valid HTTP answer: {type(error).__name__}"
            ) from None


def cycle_status_codes(*status_codes: int | None) -> Callable[[Request], int | None]:
    """Return a stub rule that cycles through ``status_codes`` by batch ID. ``None`` simulates a timeout."""
    return lambda request: status_codes[request.batch_id % len(status_codes)]


@dataclass(frozen=True)
class StandInEndpoint:
    """Stub endpoint that responds according to ``rule``, to simulate runs and failures without network calls.

    If ``inbox`` is set to a directory on shared storage, each received request is recorded there as a file.
    """

    rule: Callable[[Request], int | None] = cycle_status_codes(SUCCESS)
    inbox: str | None = None

    def keeping_requests(self, spark: SparkSession, inbox: str) -> StandInEndpoint:
        """Return a copy of this stub that records requests in ``inbox``, creating the directory if needed."""
        filesystem = HadoopFileSystem(spark, inbox)
        filesystem.make_folder(inbox)
        return StandInEndpoint(self.rule, filesystem.qualified(inbox))

    def received(self, spark: SparkSession) -> DataFrame:
        """Read the recorded requests, including any duplicates from task retries."""
        return spark.read.schema("batch_id bigint, attempt int, body string").json(
            self.inbox
        )

    def post(self, request: Request) -> Response:
        """Record the request if ``inbox`` is set, then respond or time out immediately."""
        if self.inbox:
            self._keep(request)
        status_code = self.rule(request)
        if status_code is None:
            raise TimeoutError(f"no answer within {request.timeout_seconds} s")
        return Response(status_code, json.dumps({"status": status_code}))

    def _keep(self, request: Request) -> None:
        filesystem, directory = fs.FileSystem.from_uri(
            quote(self.inbox.replace("s3a://", "s3://", 1), safe=":/@")
        )
        filename = f"{request.batch_id}-{uuid.uuid4().hex}.json"
        record = {
            "batch_id": request.batch_id,
            "attempt": request.attempt,
            "body": request.body,
        }
        # Write to a hidden file and rename it, so readers never see a partial file if the executor is lost.
        with filesystem.open_output_stream(f"{directory}/.{filename}") as stream:
            stream.write(json.dumps(record).encode())
        filesystem.move(f"{directory}/.{filename}", f"{directory}/{filename}")
