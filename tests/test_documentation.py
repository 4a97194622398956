"""Tests that the documentation matches the code."""

import re
from pathlib import Path

from attrsync import SyncSettings
from attrsync.jobs.catalog import get_all_jobs

ROOT = Path(__file__).resolve().parents[1]


def test_all_jobs_and_their_settings_are_documented():
    rows = [
        line.split("|")
        for line in (ROOT / "docs/jobs.md").read_text().splitlines()
        if line.startswith("| `")
    ]
    documented = {row[1].strip(" `"): re.findall(r"\w+", row[3]) for row in rows}
    assert documented == {
        name: list(job.__kwdefaults__ or {}) for name, job in get_all_jobs().items()
    }


def test_readme_example_settings_are_valid():
    examples = re.findall(
        r"```toml\n(.*?)```",
        (ROOT / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )
    # Dummy API key for this test.
    parsed_settings = [
        SyncSettings.from_toml(example, {"CRM_API_KEY": "not-a-real-key"})
        for example in examples
    ]
    assert [settings.connection.pause_seconds for settings in parsed_settings] == [2, 2]
