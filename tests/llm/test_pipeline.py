"""End-to-end corpus pipeline tests: each stage is applied to the previous stage's output."""

from collections import Counter
from string import ascii_letters

import corpus_pipeline
from attrsync.llm.packing import tokenize_and_split, assemble_sequences
from attrsync.llm.tokens import Vocabulary
from attrsync.sources.scratch import materialize_to_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose
from tests.support import make_df

SCHEMA = "doc_id long, text string, source string, n_chars long, kept string, copies string, removed string, row string"


def run_stages(spark, rows):
    docs, results = make_df(spark, SCHEMA, rows), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_df(spark, SCHEMA, []).dtypes
        docs = materialize_to_parquet(stage(spark, docs, "unused"), name)
        results.append(docs.collect())
    return results


def test_removes_injected_defects_and_preserves_clean_documents(spark):
    passage = generate_prose(55, "passage")
    clean_texts = {doc_id: generate_prose(150, doc_id) for doc_id in range(30)}
    texts = clean_texts | {
        30: clean_texts[0],
        31: clean_texts[1] + " one more",
        32: f"{generate_prose(150, 32)}\n{passage}",
        33: f"{passage}\n{generate_prose(150, 33)}",
    }
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3], len(text), "k", "c", "r", "w")
        for doc_id, text in texts.items()
    ]
    rows += [rows[2], *((100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS))]
    filtered, deduplicated, trimmed, mixed, packed = run_stages(spark, rows)

    assert sorted(row.doc_id for row in filtered) == sorted([*texts, 2])
    assert sorted(row.doc_id for row in deduplicated) == [*clean_texts, 32, 33]
    assert (
        sorted(tuple(row) for row in trimmed if row.doc_id in clean_texts) == rows[:30]
    )
    assert {
        row.doc_id: (row.text.strip(), row.n_chars)
        for row in trimmed
        if row.doc_id not in clean_texts
    } == {
        doc_id: (generate_prose(150, doc_id), len(generate_prose(150, doc_id)) + 1)
        for doc_id in (32, 33)
    }
    copy_counts = Counter(row.doc_id for row in mixed)
    assert (
        set(mixed) < set(trimmed)
        and set(copy_counts.values()) == {1, 2}
        and abs(len(mixed) - 48) <= 2
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts


def test_removes_repeats_over_fifty_words_regardless_of_byte_length(spark):
    letters = " ".join(ascii_letters[:51])
    accented, fifty_words, left, right = (
        " ".join(f"{letter}{i}" for i in range(count))
        for letter, count in (("é", 51), ("f", 50), ("l", 30), ("r", 30))
    )
    trimmed_by_text = {
        letters: None,
        f"é {letters}\nend": "é \nend",
        f"one {accented} two {accented}": "one  two ",
    }
    unchanged = [
        f"A {fifty_words} B",
        f"C {fifty_words} D",
        f"{left} {right}",
        f"{left} E",
        f"F {right}",
    ]
    docs = corpus_pipeline.drop_repeated_passages(
        spark, documents(spark, [*trimmed_by_text, *unchanged]), "unused"
    )
    expected = {
        doc_id: text
        for doc_id, text in enumerate([*trimmed_by_text.values(), *unchanged])
        if text
    }
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(docs).items()
    } == expected


def test_handles_empty_input(spark):
    assert run_stages(spark, []) == [[]] * len(corpus_pipeline.STAGES)


def test_sample_data_is_packed_with_high_utilization(spark, small_data):
    sequence_lengths = (
        corpus_pipeline.run(spark, small_data)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert max(length for _, length in sequence_lengths) <= 1024 and sum(
        length for _, length in sequence_lengths
    ) > 0.95 * 1024 * len(sequence_lengths)


def test_packing_stage_retains_token_ids_for_every_sequence(spark):
    rows = [(1, generate_prose(900, 1))] * 2 + [
        (1, generate_prose(20, 2)),
        (None, generate_prose(20, 3)),
        (None, generate_prose(20, 4)),
        (2, None),
    ]
    docs = make_df(spark, SCHEMA, rows)
    packed_df = materialize_to_parquet(
        corpus_pipeline.pack_sequences(spark, docs, "unused"), "packed"
    )
    pieces_df = tokenize_and_split(
        docs, Vocabulary.named("byte_bpe_50k.json", end_id=2)
    )
    assert Counter(packed_df.select(*pieces_df.columns).collect()) == Counter(
        pieces_df.collect()
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )
