"""Sequence packing is lossless, and the genetic algorithm outperforms best-fit decreasing."""

from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from attrsync.llm.bin_evolution import Island
from attrsync.llm.packing import GeneticPacker, tokenize_and_split, assemble_sequences
from attrsync.llm.queries import plan_corpus_packing
from attrsync.llm.tokens import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.llm.test_tokens import make_reference_tokenizer
from tests.support import to_multiset, make_df


def validate_and_count_sequences(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        offsets, lengths = zip(*sorted(parts))
        assert (*offsets, sum(lengths)) == tuple(
            accumulate(lengths, initial=0)
        ) and sum(lengths) <= capacity
    return len(sequences)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 19), min_size=1, max_size=40))
def test_every_offspring_is_a_valid_packing(lengths):
    island = Island(np.array(sorted(lengths, reverse=True)), 20, [0])
    parent_a, parent_b = island.founders(2)
    for packing in (
        parent_a,
        parent_b,
        island.crossover(parent_a, parent_b),
        island.crossover(parent_b, parent_a),
        island.mutate(parent_a),
    ):
        assert set(packing) == set(range(packing.max() + 1))
        assert (
            island.fills(packing).max() <= 20
            and island.cost(packing)[0] >= island.fewest_possible()
        )


def test_genetic_algorithm_improves_on_best_fit_decreasing():
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, 40)
    small = rng.integers(250, 255, 40)
    island = Island(
        np.sort(np.concatenate([large, small, 1000 - large - small]))[::-1], 1000, [0]
    )
    (best_fit,) = island.founders(1)
    assert (
        island.cost(island.evolve([best_fit], 4, 200)[0])[0]
        < island.cost(best_fit)[0] - 2
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed % 40 + 1, seed) for seed in range(200)),
    ]
    vocabulary = Vocabulary.named("byte_bpe_50k.json", 2)
    placements_df = GeneticPacker(capacity=64, shard_size=50).place(
        tokenize_and_split(documents(spark, texts), vocabulary, 64)
    )
    validate_and_count_sequences(placements_df.collect(), 64)
    pieces = defaultdict(dict)
    reference_encode = make_reference_tokenizer(vocabulary)
    for sequence in assemble_sequences(placements_df).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"),
            [piece.offset for piece in sequence.pieces[1:]],
        )
        for piece, ids in zip(sequence.pieces, parts):
            pieces[piece.doc_id][piece.piece] = ids.tolist()
    for doc_id, text in enumerate(texts):
        first, *rest = (pieces[doc_id][i] for i in range(len(pieces[doc_id])))
        assert sum(rest, first) == reference_encode(text) and all(
            len(ids) == 64 for ids in rest
        )


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    rows = [
        (1, 0, 5, "a"),
        (1, 0, 5, "a"),
        (None, None, 10, "b"),
        (2, 0, 11, "c"),
        (3, 0, None, "d"),
    ]
    pieces_df = make_df(
        spark, "doc_id long, piece int, length long, offset string", rows
    )
    packer = GeneticPacker(capacity=10)
    expected = [(2, 0, 0), (None, 1, 0), (1, 2, 0), (1, 2, 5), (3, 2, 10)]
    assert to_multiset(
        packer.place(pieces_df).select("doc_id", "sequence_id", "offset")
    ) == to_multiset(expected)
    assert packer.place(pieces_df.limit(0)).isEmpty()


def test_query_is_deterministic_and_no_worse_than_global_best_fit(spark, sample_data):
    placements = plan_corpus_packing(spark, sample_data).collect()
    global_island = Island(
        np.array(sorted((row.length for row in placements), reverse=True)), 1024, [0]
    )
    assert validate_and_count_sequences(placements, 1024) <= min(
        global_island.cost(global_island.founders(1)[0])[0],
        1.003 * global_island.fewest_possible(),
    )
    assert sorted(plan_corpus_packing(spark, sample_data).collect()) == sorted(
        placements
    )
