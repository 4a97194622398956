"""Tests for the settings file and the CLI."""

import json

import pytest

from attrsync import HttpEndpoint, StandInEndpoint, SyncSettings, SyncStore
from attrsync.cli import EXIT_INCOMPLETE, main
from attrsync.crm.endpoints import cycle_status_codes
from attrsync.jobs.catalog import get_all_jobs
from tests.support import values

# The URL and API key are dummy test values.
ENVIRONMENT = {"CRM_API_KEY": "not-a-real-key"}
CRM_CONFIG = """
[crm]
url = "https://crm.invalid/attributes"
api_key_variable = "CRM_API_KEY"
pause_seconds = 0
"""


@pytest.fixture
def settings_file(spark, small_data, tmp_path, monkeypatch):
    for name, value in ENVIRONMENT.items():
        monkeypatch.setenv(name, value)
    monkeypatch.setattr("attrsync.cli.get_session", lambda: spark)
    table_names = (
        "user_accounts",
        "known_customers",
        "reviews",
        "bonuses",
        "sync_state",
    )
    tables_toml = "".join(
        f'{table_name} = "{small_data}/{table_name}.parquet"\n'
        for table_name in table_names
    )
    path = tmp_path / "sync.toml"
    path.write_text(f'store = "{tmp_path}/store"\n[tables]\n{tables_toml}{CRM_CONFIG}')
    return path


def test_from_toml_parses_and_validates_all_sections():
    toml_text = f"""
        store = "/sync"
        mode = "resend_all"
        attributes = ["group_type", "email_type"]
        reconcile_hour = false
        tables = {{ reviews = "warehouse.reviews" }}
        eligibility = {{ brand_markers = ["KZNO"] }}
        request_format = {{ limit = 10 }}
        {CRM_CONFIG}
    """
    settings = SyncSettings.from_toml(toml_text, ENVIRONMENT)
    assert (settings.mode, settings.attributes) == (
        "resend_all",
        ("group_type", "email_type"),
    )
    assert (settings.eligibility.brand_markers, settings.request_format.limit) == (
        ("KZNO",),
        10,
    )
    assert settings.connection.endpoint == HttpEndpoint(
        "https://crm.invalid/attributes"
    )
    assert settings.reconcile_hour is None and ENVIRONMENT["CRM_API_KEY"] not in repr(
        settings
    )
    for valid_value, message in (
        ("resend_all", "is none of"),
        ("email_type", "unknown attributes"),
        ("https", "HTTP"),
    ):
        with pytest.raises(ValueError, match=message):
            SyncSettings.from_toml(toml_text.replace(valid_value, "typo"), ENVIRONMENT)
    with pytest.raises(ValueError, match="CRM_API_KEY"):
        SyncSettings.from_toml(toml_text, {})


def test_dry_run_prints_report_without_writing_store(settings_file, tmp_path, capsys):
    assert (
        main(["sync", str(settings_file), "--at", "2024-04-10T12:00", "--dry-run"]) == 0
    )
    report = json.loads(capsys.readouterr().out)
    assert report["acknowledged_rows"] == report["change_rows"] > 0
    assert not (tmp_path / "store").exists()


def test_failed_delivery_sets_exit_code_and_appears_in_request_outcomes(
    spark, settings_file, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "attrsync.sync.settings.HttpEndpoint",
        lambda url: StandInEndpoint(cycle_status_codes(503)),
    )
    assert (
        main(["sync", str(settings_file), "--at", "2024-04-10T12:00"])
        == EXIT_INCOMPLETE
    )
    main(
        [
            "run",
            "request_outcomes",
            "--settings",
            str(settings_file),
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/report"), "last_status") == [503]


def test_catch_up_runs_each_hour_and_compact_lists_folders_to_expire(
    settings_file, monkeypatch, capsys
):
    monkeypatch.setattr(
        "attrsync.sync.settings.HttpEndpoint", lambda url: StandInEndpoint()
    )
    range_args = ["--first", "2024-04-10T14:00+02:00", "--last", "2024-04-10T13:59"]
    assert main(["catch-up", str(settings_file), *range_args]) == 0
    run_times = [
        json.loads(line)["run_time"] for line in capsys.readouterr().out.splitlines()
    ]
    assert run_times == ["2024-04-10T12:00:00+00:00", "2024-04-10T13:00:00+00:00"]
    main(["compact", str(settings_file), "--cutoff", "2024-04-01"])
    assert (
        sum(
            "/audit_log/" in folder
            for folder in json.loads(capsys.readouterr().out)["folders_to_expire"]
        )
        == 2
    )


def test_purge_lists_folders_to_expire(spark, settings_file, capsys):
    main(["purge", str(settings_file)])
    report = json.loads(capsys.readouterr().out)
    state = SyncStore(
        spark, SyncSettings.from_toml(settings_file.read_text(), ENVIRONMENT)
    ).state
    assert (
        report["removed"]["state"] > 0
        and report["folders_to_expire"] == state.superseded_folders()
    )


def test_jobs_are_listed_and_accept_settings(
    spark, settings_file, small_data, tmp_path, capsys
):
    main(["jobs"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
    main(
        [
            "run",
            "assign_batches",
            "--data",
            small_data,
            "--set",
            "limit=2",
            "--output",
            f"{tmp_path}/batches",
        ]
    )
    assert max(values(spark.read.parquet(f"{tmp_path}/batches"), "batch_size")) == 2
    with pytest.raises(SystemExit, match="takes: limit"):
        main(["run", "assign_batches", "--data", small_data, "--set", "size=2"])
