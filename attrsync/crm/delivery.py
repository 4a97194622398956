"""Send requests from the executors and record a receipt for each.

Delivery is at-least-once, because Spark retries the tasks of a lost executor. Requests set absolute values,
so they are idempotent.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from attrsync.columns import WALLET
from attrsync.crm.payloads import Payload
from attrsync.crm.protocol import REJECTED
from attrsync.crm.receipts import is_acknowledged, outcome, explode_customers
from attrsync.crm.sending import Connection, Sender
from attrsync.functions.times import instant
from attrsync.functions.values import integer_divide
from attrsync.operators.joins import lookup
from attrsync.operators.rowsets import pool
from attrsync.sources.schemas import INT, LONG, SCHEMAS, TEXT, build_schema
from attrsync.sources.scratch import new_scratch_path, materialize
from attrsync.sources.tables import Table

logger = logging.getLogger(__name__)

# Stored receipts extend the input table's schema, so that all receipt reports work on them too.
RECEIPT_SCHEMA = build_schema(
    SCHEMAS["receipts"], batch_id=LONG, attempt=INT, outcome=TEXT
)
_POST_RESULT_SCHEMA = build_schema(
    **{
        name: RECEIPT_SCHEMA[name].dataType
        for name in (
            "batch_id",
            "attempt",
            "sent_at",
            "customer_ids",
            "status_code",
            "elapsed_ms",
            "response",
        )
    }
)

_REQUESTS_PER_TASK = 100
_MAX_BACKOFF_EXPONENT = 6


class DeliveryFailed(RuntimeError):
    """Raised when the connection's limit of consecutive attempts without any acknowledgement is reached."""


@dataclass(frozen=True)
class Delivery:
    """Sends the requests of one run. Each method posts eagerly and returns the rows stored in ``receipts``.

    An interrupted delivery resumes where it left off when restarted with the same ``label``.
    """

    connection: Connection
    receipts: Table
    run_time: datetime
    label: str = field(default_factory=lambda: f"post-{uuid.uuid4().hex}")

    def post(
        self, requests: DataFrame, attempt: int = 1, split_rejected: bool = False
    ) -> DataFrame:
        """Post each request, continuing after errors and timeouts. Evaluating the result does not resend anything.

        With ``split_rejected``, a request rejected for its content is recursively bisected within its task
        until the offending customers are isolated.
        """
        send = partial(_send_wave, self.connection, attempt, split_rejected)
        run_time = instant(self.run_time)
        metadata_columns = {
            "request_id": F.xxhash64(run_time, "customer_ids"),
            "run_time": run_time,
            "outcome": outcome(),
        }
        committed_labels = {
            version.label
            for version in self.receipts.versions()
            if version.kind == "append"
        }
        labels = []
        for wave_id, wave in _split_into_waves(
            requests.select("batch_id", "customer_ids", "body"), self.connection.lanes
        ):
            labels.append(f"{self.label}-{attempt}-{wave_id}")
            if labels[-1] not in committed_labels:
                with _unwrap_python_errors():
                    self.receipts.append(
                        send(wave).withColumns(metadata_columns), labels[-1]
                    )
        return self.receipts.read_labelled(*labels)

    def post_until_acknowledged(self, payload: Payload) -> DataFrame:
        """Rebatch and retry unacknowledged customers until none remain, backing off while the CRM is down."""
        pending = payload.customers
        attempt_receipts = []
        consecutive_failures = 0
        join_key = (
            F.col(WALLET).cast(pending.schema[payload.key].dataType).alias(payload.key)
        )
        for attempt in count(1):
            pending = materialize(pending)
            receipts = self.post(
                replace(payload, customers=pending).requests(), attempt
            )
            attempt_receipts.append(receipts)
            sent_count, acknowledged_count = receipts.agg(
                F.count("*"), F.count_if(is_acknowledged())
            ).first()
            if acknowledged_count == sent_count:
                return pool(attempt_receipts)
            consecutive_failures = 0 if acknowledged_count else consecutive_failures + 1
            if consecutive_failures:
                self._back_off(consecutive_failures)
            failed_keys = explode_customers(receipts.filter(~is_acknowledged())).select(
                join_key
            )
            pending = lookup(pending, failed_keys, [payload.key], "left_semi")

    def _back_off(self, consecutive_failures: int) -> None:
        if consecutive_failures >= (self.connection.give_up_after or float("inf")):
            raise DeliveryFailed(
                f"the CRM acknowledged nothing {consecutive_failures} times in a row"
            )
        delay_seconds = self.connection.backoff_seconds * 2 ** min(
            consecutive_failures - 1, _MAX_BACKOFF_EXPONENT
        )
        logger.warning("nothing was acknowledged; trying again in %g s", delay_seconds)
        time.sleep(delay_seconds)


def get_last_attempts(split_receipts: DataFrame) -> DataFrame:
    """Return each wallet's batch ID, attempt count and ``delivered`` flag for a ``split_rejected`` delivery."""
    was_split = F.equal_null("status_code", F.lit(REJECTED)) & (
        F.size("customer_ids") > 1
    )
    return explode_customers(split_receipts.filter(~was_split)).select(
        WALLET,
        "batch_id",
        F.col("attempt").alias("attempts"),
        is_acknowledged().alias("delivered"),
    )


def find_individually_rejected_wallets(receipts: DataFrame) -> DataFrame:
    """Return the wallets that the CRM rejected in single-customer requests."""
    return explode_customers(
        receipts.filter(
            (F.col("status_code") == REJECTED) & (F.size("customer_ids") == 1)
        )
    )


def _split_into_waves(
    requests: DataFrame, num_partitions: int | None
) -> Iterator[tuple[str, DataFrame]]:
    """Yield waves of requests to post sequentially, each with a content hash and ``num_partitions`` partitions.

    This bounds the number of requests per task, and so the number resent on a task retry. The requests are staged
    once, partitioned by wave, so that each wave scans only its own directory.
    """
    if num_partitions is None:
        yield uuid.uuid4().hex[:16], requests
        return
    spark = requests.sparkSession
    batch_id = F.col("batch_id")
    staging_path = new_scratch_path(spark, "outbox")
    with_wave = requests.withColumn(
        "wave", integer_divide(batch_id, num_partitions * _REQUESTS_PER_TASK)
    )
    with_wave.repartition("wave").write.partitionBy("wave").parquet(staging_path)
    staged = spark.read.schema(with_wave.schema).parquet(staging_path)
    digests = staged.groupBy("wave").agg(F.hex(F.bit_xor(F.xxhash64("body"))))
    for wave_number, digest in sorted(digests.collect()):
        wave = spark.read.schema(requests.schema).parquet(
            f"{staging_path}/wave={wave_number}"
        )
        yield digest, wave.repartitionById(
            num_partitions, (batch_id % num_partitions).cast("int")
        ).sortWithinPartitions(batch_id)


def _send_wave(
    connection: Connection, attempt: int, split_rejected: bool, wave: DataFrame
) -> DataFrame:
    """Return a lazy DataFrame of receipts. Evaluating it posts the wave, using one sender per partition.

    Each request is hundreds of kilobytes, so requests and receipts stream through Python as RDD rows, whose batches
    stay at a few megabytes. An Arrow batch would hold as many requests as the session configuration allows.
    """

    def send_partition(partition_id: int, requests: Iterator[Row]) -> Iterator[dict]:
        sender = Sender(connection, partition_id, split_rejected)
        for request in requests:
            yield from sender.send(**request.asDict(), attempt=attempt)

    return wave.sparkSession.createDataFrame(
        wave.rdd.mapPartitionsWithIndex(send_partition),
        _POST_RESULT_SCHEMA,
        verifySchema=False,
    )


@contextmanager
def _unwrap_python_errors() -> Iterator[None]:
    """Re-raise endpoint errors as ``PythonException``, since Spark wraps RDD errors in a Java exception."""
    try:
        yield
    except Py4JJavaError as error:
        if "org.apache.spark.api.python.PythonException" not in str(error):
            raise
        raise PythonException(str(error)) from None
