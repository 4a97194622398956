"""Tests that a stream resumed after new input rows arrive produces the result for the full dataset."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from attrsync.jobs.catalog import get_area_jobs, get_reference_sql
from attrsync.sources.inputs import get_input_locations
from tests.awkward import generate_edge_case_tables
from tests.support import to_multiset, query_duckdb, write_tables

STREAMED_ROLES = ("snapshot_feed", "reviews", "bonuses", "receipts", "request_archive")
LAYOUTS = ("one file", "folder", "several paths", "catalog table")
CASES = [(job, layout) for job in get_area_jobs("streams") for layout in LAYOUTS]


def resumed_result(spark, job, layout, whole, folder):
    """Run the job on two thirds of the rows, add the rest as late and partly conflicting data, then resume it."""
    tables = generate_edge_case_tables(seed=7)
    locations = get_input_locations(whole)
    for batch_index in (0, 1):
        for role in STREAMED_ROLES:
            rows = [
                row for i, row in enumerate(tables[role]) if (i % 3 == 0) == batch_index
            ]
            write_tables(folder / role / f"dt={batch_index}", **{role: rows})
            if layout == "one file":
                cumulative_dir = write_tables(
                    folder / "single", **{role: tables[role] if batch_index else rows}
                )
                locations[role] = f"{cumulative_dir}/{role}.parquet"
            elif layout == "folder":
                locations[role] = str(folder / role)
            elif layout == "several paths":
                locations[role] = [str(path) for path in (folder / role).iterdir()]
            else:
                if not batch_index:
                    locations[role] = f"{role}_{uuid.uuid4().hex}"
                    spark.catalog.createTable(locations[role], str(folder / role))
                spark.catalog.recoverPartitions(locations[role])
        result_df = get_area_jobs("streams")[job](
            spark, locations, work_dir=str(folder / "work")
        )
    return to_multiset(result_df)


@pytest.fixture(scope="module")
def results(request, spark, awkward_data, tmp_path_factory):
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(case["job"], case["layout"]) for case in selected_params]
    # Use few shuffle partitions because each stream opens a separate state store per partition.
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    pool = ThreadPoolExecutor(8)
    yield {
        case: pool.submit(
            resumed_result,
            spark,
            *case,
            awkward_data,
            tmp_path_factory.mktemp("stream"),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "layout"), CASES)
def test_resumed_stream_processes_new_rows(results, awkward_data, job, layout):
    assert results[job, layout].result() == to_multiset(
        query_duckdb(awkward_data, get_reference_sql(job))
    )
