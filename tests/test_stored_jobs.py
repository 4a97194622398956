"""Tests for persisted job outputs and reruns in the same work directory."""

import pytest

from attrsync.functions.times import DAY
from attrsync.jobs.catalog import get_all_jobs
from attrsync.jobs.workspace import AS_OF, Workspace
from attrsync.sources.schemas import CUSTOMER_SCHEMA, TEXT, build_schema
from tests.support import to_multiset, values

JOBS = get_all_jobs()


@pytest.mark.parametrize(
    "name", ["audit_log_append", "audit_log_retention", "upsert_state", "change_set"]
)
def test_job_is_idempotent(spark, small_data, tmp_path, name):
    first, second = (
        to_multiset(JOBS[name](spark, small_data, work_dir=str(tmp_path)))
        for _ in range(2)
    )
    assert first and first == second


def test_single_day_backfill_overwrites_only_that_day(spark, small_data, tmp_path):
    JOBS["snapshot_backfill"](spark, small_data, days=3, work_dir=str(tmp_path))
    JOBS["snapshot_backfill"](
        spark, small_data, as_of=AS_OF - DAY, days=1, work_dir=str(tmp_path)
    )
    version_counts = {
        day_dir.name: len(list(day_dir.iterdir())) for day_dir in tmp_path.glob("day-*")
    }
    assert version_counts == {
        "day-2024-04-08": 1,
        "day-2024-04-09": 2,
        "day-2024-04-10": 1,
    }


def test_restore_keeps_previous_state_version_readable(spark, small_data, tmp_path):
    restored_df = JOBS["restore_state_from_log"](
        spark, small_data, work_dir=str(tmp_path)
    )
    workspace = Workspace(spark, small_data, str(tmp_path))
    state_table = workspace.table("sync_state", CUSTOMER_SCHEMA)
    assert to_multiset(state_table.read()) == to_multiset(
        restored_df.to(CUSTOMER_SCHEMA)
    )
    assert to_multiset(state_table.read(version=1)) == to_multiset(
        workspace["sync_state"].to(CUSTOMER_SCHEMA)
    )


def test_malformed_bonus_rows_are_quarantined(spark, awkward_data, tmp_path):
    JOBS["bonus_typed_load"](spark, awkward_data, work_dir=str(tmp_path))
    workspace = Workspace(spark, awkward_data, str(tmp_path))
    schema = build_schema(verdict=TEXT)
    assert set(values(workspace.table("typed_bonuses", schema).read(), "verdict")) == {
        "loaded"
    }
    assert set(values(workspace.table("quarantine", schema).read(), "verdict")) == {
        "bad_start",
        "bad_expiry",
    }


def test_malformed_request_bodies_are_quarantined_and_reported_if_unacknowledged(
    spark, awkward_data, tmp_path
):
    def collect_request_ids(df):
        return set(values(df, "request_id"))

    JOBS["parse_request_archive"](spark, awkward_data, work_dir=str(tmp_path))
    JOBS["replay_failed_requests"](spark, awkward_data, work_dir=str(tmp_path))
    malformed_ids = collect_request_ids(
        JOBS["validate_requests"](spark, awkward_data).filter("verdict = 'unreadable'")
    )
    acknowledged_ids = collect_request_ids(
        Workspace(spark, awkward_data)["receipts"].filter("status_code IN (200, 202)")
    )
    assert (
        collect_request_ids(spark.read.parquet(f"{tmp_path}/quarantine/*"))
        == malformed_ids
    )
    assert (
        collect_request_ids(spark.read.parquet(f"{tmp_path}/beyond_replay/*"))
        == malformed_ids - acknowledged_ids
        != set()
    )
