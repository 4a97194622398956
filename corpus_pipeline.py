"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and returns an empty DataFrame for empty input. All but the last preserve
the columns of ``docs``, including any beyond ``doc_id``, ``text`` and ``source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrsync.llm.chosen_path import ChosenPathJoin
from attrsync.llm.expressions import WORD_PATTERN, unwrap_row, wrap_row
from attrsync.llm.mixing import apply_mix, assign_cyclic_weights
from attrsync.llm.quality import evaluate_quality
from attrsync.llm.queries import (
    MIX_SCALE,
    PASSAGE_BYTES,
    PASSAGE_WORDS,
    SOURCE_WEIGHTS,
    pack_tokens,
)
from attrsync.llm.suffix_dedup import remove_repeated_substrings
from attrsync.sources.scratch import materialize_to_parquet


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, unchanged. Null and empty texts are dropped."""
    return (
        evaluate_quality(docs.select("text", wrap_row())).filter("kept").select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each cluster of exact and near duplicates. Identical rows are deduplicated."""
    return ChosenPathJoin().representatives(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars`` to match, and drop documents that lose all their words.

    Documents with no repeated passage, including null and empty ones, are returned unchanged.
    """
    metadata = F.struct("*").withField("text", F.lit(""))
    deduped = remove_repeated_substrings(
        docs.select("doc_id", "text", metadata.alias("row")),
        PASSAGE_BYTES,
        min_words=PASSAGE_WORDS,
    )
    is_unchanged = F.size("removed") == 0
    updated_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    }
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = F.when(
            is_unchanged, F.col("row.n_chars")
        ).otherwise(n_chars)
    return unwrap_row(
        deduped.filter(is_unchanged | F.col("kept_text").rlike(WORD_PATTERN)),
        updated_columns,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, so each appears zero, one or two times. Copies keep their ``doc_id``."""
    return apply_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), scale=MIX_SCALE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs, sequence and offset of every document chunk. A document sampled twice is packed twice."""
    return pack_tokens(docs)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
