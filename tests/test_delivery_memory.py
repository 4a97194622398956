"""Tests that a delivery task uses bounded memory regardless of request count. All customers are synthetic."""

import json
import tracemalloc
from types import SimpleNamespace

from pyspark.sql import functions as F

from attrsync.crm.delivery import RECEIPT_SCHEMA, Delivery
from attrsync.crm.endpoints import Response, StandInEndpoint, cycle_status_codes
from attrsync.crm.protocol import CUSTOMER_LIST, REJECTED
from attrsync.crm.sending import Connection
from attrsync.sources.tables import Table
from tests.support import to_multiset, utc, values

MEGABYTE = 1 << 20


def post_in_one_task(spark, work_dir, post, num_requests, body, **options):
    """Send two-customer requests; return the receipts and peak Python memory growth in bytes, sampled per request."""

    def post_with_memory_tracking(request):
        if (request.batch_id, request.attempt) == (0, 1):
            tracemalloc.start()
        allocated_bytes, _ = tracemalloc.get_traced_memory()
        if request.batch_id == num_requests - 1:
            tracemalloc.stop()
        status_code, text = post(request)
        return Response(status_code, f"{allocated_bytes} {text}")

    requests_df = spark.range(num_requests, numPartitions=1).select(
        F.col("id").alias("batch_id"),
        F.expr("array('a' || id, 'b' || id) AS customer_ids"),
        F.lit(body).alias("body"),
    )
    table = Table(spark, str(work_dir / "receipts"), RECEIPT_SCHEMA)
    delivery = Delivery(
        Connection.to_stand_in(SimpleNamespace(post=post_with_memory_tracking)),
        table,
        utc("2024-04-10 12:00"),
    )
    receipts_df = delivery.post(requests_df, **options)
    return (
        receipts_df,
        receipts_df.agg(
            F.max(F.substring_index("response", " ", 1).cast("long"))
        ).first()[0],
    )


def test_task_memory_is_bounded_when_sending_requests(spark, tmp_path):
    receipts_df, peak_bytes = post_in_one_task(
        spark, tmp_path, StandInEndpoint().post, 500, "x" * 300_000
    )
    assert values(receipts_df, "batch_id") == list(range(500))
    assert peak_bytes < 10 * MEGABYTE


def test_task_memory_is_bounded_when_endpoint_records_requests(spark, tmp_path):
    endpoint = StandInEndpoint(cycle_status_codes(202)).keeping_requests(
        spark, str(tmp_path / "inbox")
    )
    _, peak_bytes = post_in_one_task(spark, tmp_path, endpoint.post, 350, "x" * 300_000)
    assert to_multiset(
        endpoint.received(spark).select("batch_id", F.length("body"))
    ) == to_multiset([(n, 300_000) for n in range(350)])
    assert peak_bytes < 10 * MEGABYTE


def test_task_memory_is_bounded_when_splitting_rejected_requests(spark, tmp_path):
    def reject_with_large_response(request):
        return Response(REJECTED, "x" * 100_000)

    body = json.dumps({CUSTOMER_LIST: ["a", "b"]})
    receipts_df, peak_bytes = post_in_one_task(
        spark, tmp_path, reject_with_large_response, 150, body, split_rejected=True
    )
    assert values(receipts_df, "attempt") == [1] * 150 + [2] * 300
    assert peak_bytes < 10 * MEGABYTE
