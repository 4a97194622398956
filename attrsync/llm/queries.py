"""Run each operator on its full table with production settings. Tables are read from ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrsync.llm.chosen_path import ChosenPathJoin
from attrsync.llm.expressions import null_to_empty, url_path
from attrsync.llm.licenses import scan_licenses
from attrsync.llm.mixing import assign_cyclic_weights, plan_mix
from attrsync.llm.packing import GeneticPacker, tokenize_and_split
from attrsync.llm.page_diff import extract_main_text
from attrsync.llm.quality import evaluate_quality
from attrsync.llm.suffix_dedup import (
    TEXT_KEY,
    remove_repeated_substrings,
    find_repeated_ranges,
    text_key,
)
from attrsync.llm.token_store import TokenStore
from attrsync.llm.tokens import Vocabulary
from attrsync.llm.url_reputation import UrlRule, filter_urls
from attrsync.operators.joins import lookup
from attrsync.sources.scratch import materialize_with_shuffle_cleanup, new_scratch_path

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
# A repeated substring counts as a passage if it meets either threshold.
PASSAGE_BYTES = 250
PASSAGE_WORDS = 51


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the ids of the pages it was compared with."""
    texts = extract_main_text(_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "partner_ids", "n_shared_lines"
    )


def cluster_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return ChosenPathJoin().classes(_table(spark, data_dir, "documents"))


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page is bad if any label marks that
    document as low quality or toxic, and it counts once regardless of the number of labels.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(url_path("url"), r"/(\d+)(?:\.html?|/)?\z", 1).try_cast(
        "long"
    )
    labels = (
        _table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.expr("bool_or(quality = 0 OR toxic = 1) AS bad"))
    )
    labeled_urls = lookup(
        pages.select("url", doc_id.alias("doc_id")), labels, ["doc_id"], "inner"
    )
    return filter_urls(pages, labeled_urls, URL_RULES).drop("url")


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix of 150% of the corpus, with at most two copies each."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), scale=MIX_SCALE
    )
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, a flag for short or repetitive text, and the result of all quality rules."""
    metrics = evaluate_quality(_table(spark, data_dir, "documents"))
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words").alias(
        "base_failed"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return metrics.select("doc_id", *count_cols, base_failed, "kept", "failed_rules")


def detect_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licenses, plus the position and wording differences of each notice."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def store_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all token ids to ``store`` as ORC, then read back each document's offset, length and checksum."""
    vocabulary = Vocabulary.named("word_bpe_49k.json", end_id=1, folder=tokenizers)
    token_store = TokenStore(spark, store or new_scratch_path(spark, "tokens"))
    return token_store.write(
        _table(spark, data_dir, "documents"), vocabulary
    ).checksums()


def plan_packing(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Assign each chunk of ``docs`` a position in a 1,024-token sequence, replacing its token ids with a checksum."""
    packer = GeneticPacker()
    chunks = tokenize_and_split(
        docs,
        Vocabulary.named("byte_bpe_50k.json", end_id=2, folder=tokenizers),
        packer.capacity,
    )
    return packer.place(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def pack_tokens(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences, returning each chunk with its ``ids``, checksum and position.

    Packing materializes and shuffles its rows several times, so it runs on digests. The ids are then re-encoded and
    joined back, which shuffles them only once.
    """
    packer = GeneticPacker()
    chunks = tokenize_and_split(
        docs,
        Vocabulary.named("byte_bpe_50k.json", end_id=2, folder=tokenizers),
        packer.capacity,
    )
    hashed = chunks.withColumn("digest", F.unhex(F.sha2("ids", 256)))
    packed = packer.place(hashed.drop("ids")).join(
        hashed.select("digest", "ids").dropDuplicates(["digest"]), "digest"
    )
    return packed.drop("digest").withColumn("ids_crc32", F.crc32("ids"))


def plan_corpus_packing(
    spark: SparkSession, data_dir: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Return the packing plan for all documents."""
    return plan_packing(_table(spark, data_dir, "documents"), tokenizers)


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of at least 400 bytes, and hash the remaining bytes.

    Passages of over 50 words are often shorter than that and are not removed. ``n_passage_bytes`` therefore counts the
    bytes in repeats of at least ``PASSAGE_BYTES`` or ``PASSAGE_WORDS``, whether or not they were removed.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    passages = find_repeated_ranges(docs, PASSAGE_BYTES, min_words=PASSAGE_WORDS)
    # Materialize first so the two suffix sorts never use disk space at the same time.
    passage_sizes = materialize_with_shuffle_cleanup(
        passages.select(*TEXT_KEY, removed_bytes.alias("n_passage_bytes")),
        "passage-sizes",
    )
    dedup_stats = remove_repeated_substrings(docs).select(
        *text_key(),
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    return (
        dedup_stats.join(passage_sizes, TEXT_KEY, "left")
        .drop(*TEXT_KEY)
        .fillna({"n_passage_bytes": 0})
    )
