"""Check token encoding against the reference tokenizer, and the round trip through ORC."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from attrsync.llm.queries import store_tokens
from attrsync.llm.token_store import TokenStore
from attrsync.llm.tokens import Vocabulary, CachingWordEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose
from tests.support import to_multiset, get_final_plan, make_df

FRAGMENTS = [
    *"aZs1.,!'#é名Σ😀 \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u0301\u0338<",
    "  ",
    "'re",
    "<|endoftext|>",
]


def make_reference_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.named("word_bpe_49k.json", end_id=1)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    vocabulary = Vocabulary.named(name, end_id=2)
    encoder = CachingWordEncoder(Path(vocabulary.path).read_text(encoding="utf-8"))
    reference_encode = make_reference_tokenizer(vocabulary)

    @settings(database=None, deadline=None, max_examples=500)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(["skipped", *texts])[1:], 2).to_pylist() == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(Vocabulary.named("byte_bpe_50k.json", 2).path).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    text, config = "one.\ntwo", json.dumps(config)
    assert CachingWordEncoder(config).encode(pa.array([text]), 2).to_pylist() == [
        [*Tokenizer.from_str(config).encode(text).ids, 2]
    ]


def test_edge_case_rows_round_trip_through_token_store(spark, vocabulary, tmp_path):
    rows = [
        (None, "no id"),
        (-5, "b"),
        (-5, "b"),
        (-5, "c"),
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(30_000, 1)]),
    ]
    docs = make_df(spark, "doc_id long, text string, ids string", rows[::-1])
    ids = [make_reference_tokenizer(vocabulary)(text) for _, text in rows]
    expected = zip(
        [row[0] for row in rows],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(tuple, ids),
    )
    assert to_multiset(
        TokenStore(spark, str(tmp_path / "odd")).write(docs, vocabulary).read()
    ) == to_multiset(list(expected))
    assert (
        TokenStore(spark, str(tmp_path / "empty"))
        .write(documents(spark, []), vocabulary)
        .checksums()
        .isEmpty()
    )


@pytest.mark.parametrize(
    "doc_id, text",
    [("NULL", "string(id)"), ("7", "repeat('a ', 40) || id"), ("7", "'the same'")],
)
def test_skewed_doc_id_is_spread_across_shards_with_contiguous_offsets(
    spark, vocabulary, tmp_path, configured, doc_id, text
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(0, 800, numPartitions=8).selectExpr(
        f"{doc_id} AS doc_id", f"{text} AS text"
    )
    stored_rows = (
        TokenStore(spark, str(tmp_path))
        .write(docs, vocabulary)
        .read()
        .orderBy("start")
        .collect()
    )
    reference_encode = make_reference_tokenizer(vocabulary)
    assert sorted(row.ids for row in stored_rows) == sorted(
        reference_encode(row.text) for row in docs.collect()
    )
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    shard_counts_df = (
        spark.read.orc(str(tmp_path / "documents")).groupBy("shard").count()
    )
    assert max(row_count for _, row_count in shard_counts_df.collect()) <= 200


def test_orc_files_have_stripes_run_length_encoding_row_indexes_and_bloom_filters(
    spark, vocabulary, tmp_path
):
    docs = spark.range(6000).selectExpr(
        "2 * id AS doc_id", "sha2(string(id), 256) AS text"
    )
    store = TokenStore(spark, str(tmp_path)).write(
        docs, vocabulary, stripe_bytes=1 << 16
    )
    jvm, (file, *_) = spark._jvm, sorted((tmp_path / "documents").glob("*.orc"))
    orc = jvm.org.apache.orc.OrcFile
    reader = orc.createReader(
        jvm.org.apache.hadoop.fs.Path(str(file)),
        orc.readerOptions(spark._jsc.hadoopConfiguration()),
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert (
        len(reader.getStripes()) > 1
        and {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    )
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )
    lookup_df = store.read().filter("doc_id = 4000")
    assert (
        "EqualTo(doc_id,4000)" in get_final_plan(lookup_df) and lookup_df.count() == 1
    )


def test_query_output_matches_reference_tokenizer(
    spark, sample_data, vocabulary, configured
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    results = collect_by_id(store_tokens(spark, sample_data))
    start = 0
    reference_encode = make_reference_tokenizer(vocabulary)
    for row in (
        pq.read_table(f"{sample_data}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = reference_encode(row["text"])
        assert tuple(results[row["doc_id"]].values()) == (
            row["doc_id"],
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        start += len(ids)
