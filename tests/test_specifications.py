"""Tests that each job with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from attrsync.jobs.catalog import get_all_jobs, get_reference_sql
from tests.support import to_multiset, query_duckdb

JOBS = get_all_jobs()
JOBS_WITH_SPECS = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def folders(sample_data, awkward_data, empty_data, partitioned_data):
    return {
        "sample": sample_data,
        "awkward": awkward_data,
        "empty": empty_data,
        "partitioned": partitioned_data,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Provide a future per selected case. Jobs run concurrently because one small job leaves most cores idle."""

    def run_job(name, dataset):
        return JOBS[name](spark, folders[dataset]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = dict.fromkeys(
        (case["name"], dataset)
        for case in selected_params
        for dataset in case["dataset"].split(" and ")
    )
    pool = ThreadPoolExecutor(8)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def column_types(table):
    return [
        (field.name, "instant" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_reference_sql(results, folders, name, dataset):
    actual = results[name, dataset].result()
    expected = query_duckdb(folders[dataset], get_reference_sql(name))
    assert column_types(actual) == column_types(expected)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})
    assert actual_rows or dataset != "sample"


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SPECS])
def test_job_without_reference_sql_handles_edge_cases_and_empty_tables(
    results, name, dataset
):
    assert (results[name, dataset].result().num_rows == 0) == (dataset == "empty")


@pytest.mark.parametrize("dataset", ["awkward and partitioned"])
@pytest.mark.parametrize("name", JOBS)
def test_partitioned_and_unpartitioned_inputs_produce_same_result(
    results, name, dataset
):
    unpartitioned, partitioned = (
        results[name, layout].result() for layout in dataset.split(" and ")
    )
    assert column_types(partitioned) == column_types(unpartitioned)
    if "claim_probability" in unpartitioned.column_names:
        # Compare approximately: the iterative fit converges within a tolerance and depends on summation order.
        scores = [
            sorted(table["claim_probability"].to_pylist())
            for table in (unpartitioned, partitioned)
        ]
        assert scores[1] == pytest.approx(scores[0], abs=1e-5)
        unpartitioned, partitioned = (
            table.drop("claim_probability") for table in (unpartitioned, partitioned)
        )
    assert to_multiset(partitioned) == to_multiset(unpartitioned)
