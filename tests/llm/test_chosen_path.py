"""Tests for near-duplicate clustering, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from attrsync.llm.chosen_path import ChosenPathJoin
from attrsync.llm.cluster_check import ClusterVerifier
from attrsync.llm.queries import cluster_near_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import to_multiset, make_df


def brute_force(texts):
    """Return each text's index, cluster ID and link count, using all-pairs Jaccard similarity of 5-word shingles."""
    tokenized = [(text or "").encode().split() for text in texts]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    cluster_ids, link_counts = list(range(len(shingles))), [0] * len(shingles)
    for i, j in combinations(range(len(shingles)), 2):
        overlap = len(shingles[i] & shingles[j])
        if 5 * overlap >= 4 * (len(shingles[i]) + len(shingles[j]) - overlap):
            link_counts[i] += 1
            link_counts[j] += 1
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return list(zip(range(len(shingles)), cluster_ids, link_counts))


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.mark.parametrize(
    "limits", [{}, {"leaf_size": 4, "task_size": 40, "tile_sets": 8, "huge_blocks": 2}]
)
def test_clusters_chains_and_shared_passages_match_brute_force(spark, limits):
    base = generate_prose(200, "base")
    passage = generate_prose(40, "passage")
    texts = [
        *EDGE_CASE_TEXTS,
        *[base] * 30,
        *(apply_random_edits(base, seed % 6, seed) for seed in range(90)),
    ]
    texts += [f"{passage} {generate_prose(seed % 60 + 1, seed)}" for seed in range(150)]
    texts += [make_numbered_words(8 * step, 8 * step + 100) for step in range(12)]
    texts += [
        f"{base} {make_numbered_words(0, 1 + i % 3 * 20, f's{i // 2}x')}"
        for i in range(60)
    ] * 2
    texts += [
        generate_prose(20_000, "long"),
        apply_random_edits(generate_prose(20_000, "long"), 100, 0),
    ]
    assert to_multiset(
        ChosenPathJoin(**limits).classes(documents(spark, texts))
    ) == to_multiset(brute_force(texts))


def test_dense_cluster_counts_are_exact_without_comparing_most_pairs(
    spark, monkeypatch
):
    def make_variant(seed):
        rng = random.Random(seed)
        words = make_numbered_words(0, 200).split()
        for _ in range(2 if seed % 25 else 3 + seed // 25 % 4):
            words[rng.randrange(len(words))] = rng.choice(["red", "green"])
        return " ".join(words)

    block_counts = []
    original_check_in_tiles = ClusterVerifier._check_in_tiles

    def spy_check_in_tiles(verifier, sets):
        block_counts.extend(row.blocks for row in sets.select("blocks").collect())
        return original_check_in_tiles(verifier, sets)

    monkeypatch.setattr(ClusterVerifier, "_check_in_tiles", spy_check_in_tiles)
    texts = [*map(make_variant, range(400)), *map(make_variant, range(30))]
    join = ChosenPathJoin(task_size=100, tile_sets=8, huge_blocks=2)
    assert to_multiset(join.classes(documents(spark, texts))) == to_multiset(
        brute_force(texts)
    )
    assert sum(block_counts) < 400 * (400 / 8) / 3


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = [
        make_numbered_words(0, stop, f"p{pair}x")
        for pair in range(600)
        for stop in (104, 84 if pair % 2 else 83)
    ]
    matched = (
        ChosenPathJoin()
        .classes(documents(spark, texts))
        .filter("n_links > 0")
        .collect()
    )
    assert all(row.doc_id // 2 % 2 for row in matched) and len(matched) >= 0.995 * 600


def test_higher_recall_requires_more_runs():
    assert (
        1
        <= ChosenPathJoin(recall=0.8).runs
        < ChosenPathJoin(recall=0.99).runs
        < ChosenPathJoin().runs
    )
    with pytest.raises(ValueError, match="out of reach"):
        ChosenPathJoin(threshold=0.01)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = make_numbered_words(0, 100)
    near_duplicate = make_numbered_words(0, 99)
    rows = [
        (5, text, "a"),
        (5, text, "a"),
        (7, near_duplicate, "b"),
        (None, text, "c"),
        (9, None, None),
    ]
    docs = make_df(spark, "doc_id long, text string, class_id string", rows)
    assert to_multiset(ChosenPathJoin().classes(docs)) == to_multiset(
        [(5, 5, 2), (5, 5, 2), (7, 5, 2), (None, None, 0), (9, 9, 0)]
    )
    assert to_multiset(ChosenPathJoin().representatives(docs)) == to_multiset(
        [rows[0], *rows[3:]]
    )
    assert ChosenPathJoin().classes(documents(spark, [])).isEmpty()


def test_skewed_or_null_ids_are_not_sorted_in_a_single_task(spark):
    hot_key_row = (3, make_numbered_words(0, 60, "hot"))
    null_id_rows = [(None, make_numbered_words(0, 9, f"n{i}x")) for i in range(200)]
    unique_rows = [
        (doc_id, make_numbered_words(0, 9, f"o{doc_id}x")) for doc_id in range(10, 210)
    ]
    docs = make_df(
        spark,
        "doc_id long, text string",
        [*[hot_key_row] * 200, *[(4, hot_key_row[1])] * 2, *null_id_rows, *unique_rows],
    )
    deduped = ChosenPathJoin().representatives(docs.repartition(4))
    assert to_multiset(deduped) == to_multiset(
        [hot_key_row, *null_id_rows, *unique_rows]
    )
    assert "Window" not in deduped._jdf.queryExecution().executedPlan().toString()


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    texts = (
        pq.read_table(f"{small_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert to_multiset(cluster_near_duplicates(spark, small_data)) == to_multiset(
        brute_force(texts)
    )
