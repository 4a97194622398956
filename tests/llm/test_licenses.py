"""Tests for license detection in prose, covering exact, reworded, altered and missing notices."""

import textwrap

import pyarrow.parquet as pq
import pytest

from attrsync.llm.license_templates import TEMPLATES
from attrsync.llm.licenses import LicenseScanner, scan_licenses
from attrsync.llm.queries import detect_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def test_finds_every_template_at_correct_offset_despite_line_wrapping(scanner):
    for seed, (name, template) in enumerate(TEMPLATES):
        prefix = generate_prose(200, seed) + "\n"
        notice = "\n * ".join(textwrap.wrap(template.upper(), 50))
        (match,) = scanner.scan(f"{prefix}{notice}\n{generate_prose(200, -seed)}")
        assert (match.license, match.status, match.start) == (
            name,
            "exact",
            len(prefix),
        )
        assert match.end == len(prefix + notice.rstrip(".")) and match.saved_bytes > 0


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Distributed under the terms of the MIT licence.",
            ("MIT", "variant", [], ["terms", "of", "the"]),
        ),
        (
            "Provided under CC BY-NC-SA 4.0",
            ("CC-BY-NC-SA-4.0", "variant", ["licensed"], []),
        ),
        (
            "This is not licensed under the MIT License.",
            ("MIT", "altered", [], ["not"]),
        ),
        ("There is no fee. Licensed under the MIT License.", ("MIT", "exact", [], [])),
        (
            "Licensed under the Apache License, Version 1.1",
            ("Apache-2.0", "altered", ["2"], []),
        ),
        ("She lost her driving license under the bridge.", None),
    ],
)
def test_wording_differences_determine_match_status(scanner, text, expected):
    actual = [
        (match.license, match.status, match.missing_words, match.added_words)
        for match in scanner.scan(text)
    ]
    assert actual == ([expected] if expected else [])


def test_finds_all_notices_in_long_text(scanner):
    text = (
        "All rights reserved. Released under the MIT License. Some other words here. "
        * 100
    )
    assert [match.license for match in scanner.scan(text)] == [
        "LicenseRef-All-Rights-Reserved",
        "MIT",
    ] * 100


def test_finds_short_notice_next_to_text_that_longer_templates_compress_better(scanner):
    # Synthetic file header used as test input.
    header = (
        "Copyright (C) 2020 Example Ltd. All rights reserved. This program is distributed in the hope that it will be "
        "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
        "PARTICULAR PURPOSE. See the GNU General Public License for more details. You should have received a copy of "
        "the GNU General Public License along with this program; if not, write to the Free Software Foundation."
    )
    assert [(match.license, match.status) for match in scanner.scan(header)] == [
        ("LicenseRef-All-Rights-Reserved", "exact")
    ]


def test_finds_short_notice_after_any_prose_despite_low_compression_gain(
    scanner, sample_data
):
    texts = pq.read_table(f"{sample_data}/documents.parquet")["text"].to_pylist()
    actual = [
        {
            (match.license, match.status)
            for match in scanner.scan(f"{text} All rights reserved.")
        }
        for text in texts
    ]
    assert [
        i
        for i, notices in enumerate(actual)
        if ("LicenseRef-All-Rights-Reserved", "exact") not in notices
    ] == []


def test_handles_edge_case_rows_custom_templates_and_empty_input(spark):
    notice = generate_prose(20_000, 1) + " Shared under the house rules."
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, notice), (None, notice)]
    docs = make_df(spark, "doc_id long, text string, licenses int", rows)
    actual = scan_licenses(
        docs, [("House", "shared under the house rules")], cues=["house"]
    ).drop("findings")
    assert to_multiset(actual) == to_multiset(
        [(doc_id, ("House",) if doc_id is None else ()) for doc_id, _ in rows]
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_matches_substring_search(spark, sample_data):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    actual = collect_by_id(detect_licenses(spark, sample_data))
    for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist():
        assert actual[row["doc_id"]]["licenses"] == [
            name for name, phrase in phrases.items() if phrase in row["text"]
        ]
