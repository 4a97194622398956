"""Check quality metrics against a pure Python reference, and filter decisions against labels."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from attrsync.llm.quality import THRESHOLDS, Threshold, evaluate_quality
from attrsync.llm.queries import evaluate_document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    uses_python,
)
from tests.support import to_multiset, make_df

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a",
        "a a a a",
        "x\nx\n x\nx\r\n\n\n \n \nx",
        "a b c d a b\nc <#>",
        generate_prose(30_000, 1),
    ]
    results = collect_by_id(evaluate_quality(documents(spark, texts)))
    assert [
        tuple(results[doc_id][name] for name in BASE_METRICS)
        for doc_id in range(len(texts))
    ] == list(map(plain_counts, texts))


def test_each_rule_rejects_only_the_text_that_violates_it(spark):
    clean_text = generate_prose(400, 1)
    words = clean_text.split()
    lines = clean_text.split("\n")
    failing_texts = {
        "n_words": " ".join(words[:49]),
        "mean_word_length": " ".join(
            word if len(word) < 4 else word * 3 for word in words
        ),
        "symbol_ratio": clean_text.replace("ba", "#"),
        "stop_word_ratio": re.sub("the|of|and", "", clean_text),
        "letterless_word_ratio": " ".join(
            f"{word} {i}" for i, word in enumerate(words)
        ),
        "repeat_word_ratio": " ".join(words[:60] * 2),
        "capital_ratio": " ".join(
            word if len(word) < 4 else word.upper() for word in words
        ),
        "dup_line_ratio": clean_text + "\nmore" * 20,
        "bullet_line_ratio": "\n".join(f" • {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}.. " for line in lines),
    }
    assert list(failing_texts) == [rule.measure for rule in THRESHOLDS]
    results = collect_by_id(
        evaluate_quality(
            documents(
                spark, [*failing_texts.values(), clean_text, " ".join(words[:50])]
            )
        )
    )
    verdicts = [
        (results[doc_id]["failed_rules"], results[doc_id]["kept"])
        for doc_id in sorted(results)
    ]
    assert verdicts == [
        *(([name], False) for name in failing_texts),
        ([], True),
        ([], True),
    ]


def test_handles_custom_thresholds_and_edge_case_input(spark):
    docs = make_df(
        spark,
        "doc_id long, text string, kept string, words int",
        [(None, None, "x", 1), *[(1, "a b", "y", 2)] * 2],
    )
    result_df = evaluate_quality(docs, [Threshold("n_words", least=2, most=2)])
    assert to_multiset(result_df.select("doc_id", "words", "kept")) == to_multiset(
        [(None, 1, False), (1, 2, True), (1, 2, True)]
    )
    assert evaluate_quality(docs, []).filter("kept").count() == 3
    assert evaluate_quality(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="unknown measure"):
        Threshold("beauty")


def test_query_matches_labels_without_python_udfs_or_shuffle(spark, sample_data):
    result_df = evaluate_document_quality(spark, sample_data)
    assert (
        not uses_python(result_df)
        and "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    results = collect_by_id(result_df)
    for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist():
        assert tuple(
            results[row["doc_id"]][name] for name in BASE_METRICS
        ) == plain_counts(row["text"])
    assert not any(row["kept"] and row["base_failed"] for row in results.values())
    labels = [
        row
        for row in pq.read_table(f"{sample_data}/labels.parquet").to_pylist()
        if not results[row["doc_id"]]["base_failed"]
    ]
    assert sum(
        results[row["doc_id"]]["kept"] == bool(row["quality"]) for row in labels
    ) >= 0.99 * len(labels)
