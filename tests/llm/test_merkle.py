"""Merkle trees: root hashes identify equal texts, and subtree diffs locate edits."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from attrsync.llm.merkle import (
    build_tree,
    compare_trees,
    compare_versions,
    diff_trees,
    fingerprint,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose
from tests.support import to_multiset, make_df

TEXTS = st.text("ab .!\n#\r。", max_size=40)


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS, TEXTS)
def test_leaves_cover_text_and_root_hashes_match_only_for_equal_texts(text, other_text):
    tree = build_tree(text)
    other_tree = build_tree(other_text)
    leaves = [
        leaf for section in tree[3] for paragraph in section[3] for leaf in paragraph[3]
    ]
    assert "".join(text[leaf[1] : leaf[2]] for leaf in leaves) == text
    assert (tree[0] == other_tree[0]) == (text == other_text)
    assert 0 <= diff_trees(tree, other_tree)[0] == diff_trees(other_tree, tree)[0] <= 1
    assert diff_trees(tree, tree) == (1, [], [])


def test_edit_changes_one_branch_and_is_located_by_diff():
    head = generate_prose(3000, 1) + " "
    tail = " " + generate_prose(3000, 2)
    old = build_tree(f"{head}Old words.{tail}")
    new = build_tree(f"{head}Some new words.{tail}")
    similarity, removed, added = diff_trees(old, new)
    assert (removed, added) == (
        [(len(head), len(head) + 11)],
        [(len(head), len(head) + 16)],
    ) and 0.99 < similarity < 1
    assert (
        len(old[3]) > 5
        and len({section[0] for section in new[3]} - {section[0] for section in old[3]})
        <= 2
    )


def test_stored_tree_comparison_matches_direct_text_comparison(spark):
    rows = [
        (doc_id, text, f"{text or ''}\nMore.")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(20_000, 1)])
    ]
    docs = make_df(spark, "doc_id long, text string, later string", rows)
    trees_df = fingerprint(
        fingerprint(docs, "later").withColumnRenamed("tree", "later_tree")
    )
    expected_df = compare_versions(docs, "text", ["later"]).drop("later_fingerprint")
    results = collect_by_id(compare_trees(trees_df, "tree", "later_tree"))
    assert {
        key: list(row.values()) for key, row in collect_by_id(expected_df).items()
    } == {key: list(row.values()) for key, row in results.items()}
    assert results[0]["fingerprint"] == results[1]["fingerprint"] and results[
        len(EDGE_CASE_TEXTS)
    ]["likeness"] == pytest.approx(1, abs=0.01)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = make_df(
        spark,
        "doc_id long, text string, fingerprint int, other int",
        [(None, "a", 1, 2)] * 2,
    ).withColumnRenamed("other", "a.b")
    assert to_multiset(fingerprint(docs).drop("tree")) == to_multiset(
        [(None, 2, build_tree("a")[0].hex())] * 2
    )
    assert fingerprint(documents(spark, [])).isEmpty()
