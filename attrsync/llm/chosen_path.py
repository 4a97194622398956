"""Near-duplicate detection using a Chosen Path similarity join on word shingles.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each run starts with all
sets in one bucket and splits it recursively: a bucket samples a few coordinates of the MinHash signature, and sets
that share a token at a sampled coordinate form a child bucket. A bucket is compared by brute force once it is small,
or so dense that splitting would not reduce its pair count. Independent runs execute in parallel to reach the target
recall. Buckets are split with shuffles until they fit in a single task, and locally after that.

Candidate pairs are never materialized. Sets in a leaf bucket with similar sketches form a *cluster*, identified by its
minimum set ID, so different runs mostly produce the same clusters. Each cluster is then verified against the full
shingle sets, with exact duplicates verified only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from attrsync.llm.batches import map_groups, map_rows
from attrsync.llm.cluster_check import SET_KEY, ClusterVerifier, find_spanning_links
from attrsync.llm.expressions import wrap_row
from attrsync.llm.shingles import NUM_PERMUTATIONS, compute_minhash, hash_shingles
from attrsync.operators.components import connected_components
from attrsync.operators.joins import lookup, matching, not_matching
from attrsync.operators.rowsets import get_first_per_key, pool
from attrsync.sources.scratch import materialize_to_parquet, materialize

_SIMILARITY_PROBES = 32


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    There are no false positives, and a pair exactly at the threshold is found with probability at least ``recall``.
    The other settings only affect performance: ``leaf_size`` is the bucket size at which to switch to brute force,
    ``task_size`` is the number of sketches that fit in a task, and each block (one side of a verification tile) holds
    about ``tile_sets`` sets or ``tile_shingles`` shingles. Clusters with more than ``huge_blocks`` blocks use the
    optimizations for huge clusters.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 250
    task_size: int = 4096
    tile_sets: int = 512
    tile_shingles: int = 400_000
    huge_blocks: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold must lie in (0, 1], recall in (0, 1), and a shingle needs a word"
            )
        if self.runs * self.branching > NUM_PERMUTATIONS:
            raise ValueError(
                f"a recall of {self.recall} is out of reach at a threshold of {self.threshold}"
            )

    @property
    def branching(self) -> int:
        """Number of coordinates sampled per bucket, enough for a similar pair to share 1.5 children on average."""
        return math.ceil(1.5 / self.threshold)

    @property
    def runs(self) -> int:
        """Number of runs required, modeling per-run recall as the survival probability of a branching process."""
        survival_prob = 1.0
        for _ in range(200):
            survival_prob = 1 - (1 - self.threshold * survival_prob) ** self.branching
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log(1 - survival_prob))
            if survival_prob < 1
            else 1
        )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch coordinates. Splits the false-negative budget equally with ``runs``."""
        p = self.threshold
        binomial_pmf = (
            math.comb(NUM_PERMUTATIONS, n) * p**n * (1 - p) ** (NUM_PERMUTATIONS - n)
            for n in range(NUM_PERMUTATIONS)
        )
        return sum(
            miss_prob <= (1 - self.recall) / 2 for miss_prob in accumulate(binomial_pmf)
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

        A class is a connected component of the similarity graph, identified by its minimum ``doc_id``. ``n_links``
        counts the other rows a row is linked to, including exact duplicates. Words are split on ASCII whitespace and
        compared exactly. A text shorter than a shingle yields a single shingle, so null, empty and blank texts are
        duplicates of each other. Repeated rows count as duplicates, and rows with a null ``doc_id`` get a null class
        and no links. Long texts are not truncated, other columns are ignored, and empty input produces empty output.
        """
        texts = docs.select(
            F.col("doc_id").cast("long").alias("node"),
            F.hash("text").alias("version"),
            F.col("text").cast("binary"),
        )
        schema = "node long, version int, digest binary, size long, roots array<long>, sketch binary"
        signatures = materialize(map_rows(texts, self._embed, schema))
        representative = F.min(F.struct(*SET_KEY, "size", "roots", "sketch")).alias(
            "first"
        )
        deduplicated = (
            signatures.dropna(subset="node")
            .groupBy("digest")
            .agg(representative, F.count("*").alias("copies"))
        )
        sets = materialize(deduplicated.select("digest", "copies", "first.*"))

        clusters_by_node = (
            self._clusters(sets)
            .groupBy("node")
            .agg(F.collect_set("cluster").alias("clusters"))
        )
        members = sets.join(clusters_by_node, "node").withColumn(
            "cluster", F.explode("clusters")
        )
        earlier_clusters = F.sort_array(
            F.filter("clusters", lambda cluster_id: cluster_id < F.col("cluster"))
        ).alias("earlier")
        verifier = ClusterVerifier(
            self.threshold,
            self.shingle_words,
            self.tile_sets,
            self.tile_shingles,
            self.huge_blocks,
        )
        verified_links = materialize(
            verifier.links(
                members.select("cluster", *SET_KEY, "size", "copies", earlier_clusters),
                texts,
            )
        )
        components = connected_components(verified_links, "node", "linked_to")
        link_counts = verified_links.groupBy(*SET_KEY).agg(
            F.sum("links").alias("links")
        )
        labeled_sets = sets.join(components, "node", "left").join(
            link_counts, SET_KEY, "left"
        )
        classes_by_digest = labeled_sets.select(
            "digest",
            F.coalesce("root", "node").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        doc_digests = signatures.select(
            F.col("node").alias("doc_id"),
            F.when(F.isnotnull("node"), F.col("digest")).alias("digest"),
        )
        return (
            lookup(doc_digests, classes_by_digest, ["digest"])
            .select("doc_id", "class_id", "n_links")
            .fillna(0, "n_links")
        )

    def representatives(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping one full row per class: a row whose ``doc_id`` is the class ID.

        All rows with a null ``doc_id`` are kept. Rows that share an ID are deduplicated within each task before the
        shuffle, so neither null nor duplicate IDs cause skew.
        """
        grouped_by_id = self.classes(docs).dropna(subset="doc_id").groupBy("doc_id")
        id_stats = grouped_by_id.agg(
            F.every(F.col("doc_id") == F.col("class_id")).alias("names_class"),
            F.count("*").alias("rows"),
        )
        duplicate_ids = materialize_to_parquet(
            id_stats.filter("NOT names_class OR rows > 1"), "duplicates"
        )
        wrapped_docs = docs.select(F.col("doc_id").cast("long"), wrap_row())
        result_dfs = [not_matching(wrapped_docs, duplicate_ids, ["doc_id"])]
        if not (repeated_class_ids := duplicate_ids.filter("names_class")).isEmpty():
            result_dfs.append(
                get_first_per_key(
                    matching(wrapped_docs, repeated_class_ids, ["doc_id"]),
                    ["doc_id"],
                    [F.xxhash64("row.text")],
                )
            )
        return pool(result_dfs).select("row.*")

    def _embed(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """MinHash each text, keeping full tokens for each run's first split and 16 bits per token as the sketch."""
        num_root_tokens = self.runs * self.branching
        for node, version, text in rows:
            shingles = hash_shingles(text, self.shingle_words)
            signature = compute_minhash(shingles)
            root_tokens = signature[:num_root_tokens].view(np.int64)
            sketch = signature.astype("<u2").tobytes()
            yield node, version, xxh3_128_digest(shingles), len(
                shingles
            ), root_tokens, sketch

    def _clusters(self, sets: DataFrame) -> DataFrame:
        """Return a ``(cluster, node)`` row each time a set shares a leaf bucket with sets that have similar sketches."""
        # Most sets land in singleton buckets after the first split, so do that split before joining the sketches.
        root_tokens = sets.select("node", F.posexplode("roots"))
        paths = root_tokens.select("node", F.xxhash64("pos", "col").alias("path"))
        shared_paths = paths.groupBy("path").count().filter("count > 1")
        members = lookup(paths, shared_paths, ["path"], "inner").join(
            sets.select("node", "sketch"), "node"
        )
        small_bucket_dfs, cluster_dfs = [], []
        while True:
            members = materialize(members)
            small_bucket_dfs.append(
                members.filter(F.col("count") <= self.task_size).select(
                    "path", "node", "sketch"
                )
            )
            large_buckets = members.filter(F.col("count") > self.task_size)
            if large_buckets.isEmpty():
                break
            is_dense = (_mean_similarity_agg() * self.branching >= 1).alias("tight")
            bucket_stats = large_buckets.groupBy("path").agg(
                is_dense, F.min("node").alias("cluster")
            )
            classified = materialize(
                lookup(large_buckets, bucket_stats, ["path"], "inner")
            )
            # Sketch filtering would prune few pairs from a dense bucket, so send it straight to exact verification.
            cluster_dfs.append(classified.filter("tight").select("cluster", "node"))
            children = classified.filter("NOT tight").select(
                "node", F.explode(self._child_paths()).alias("path"), "sketch"
            )
            members = lookup(
                children,
                children.groupBy("path").count().filter("count > 1"),
                ["path"],
                "inner",
            )
        buckets = (
            pool(small_bucket_dfs)
            .repartition("path")
            .sortWithinPartitions("path", "node")
        )
        min_matches = self.least_agreement

        def cluster_bucket(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
            nodes, sketches = zip(*rows)
            sketch_matrix = np.frombuffer(b"".join(sketches), "<u2").reshape(
                len(nodes), NUM_PERMUTATIONS
            )

            def is_similar(idx: int, candidates: np.ndarray) -> np.ndarray:
                return (sketch_matrix[candidates] == sketch_matrix[idx]).sum(
                    axis=1
                ) >= min_matches

            leaves = self._leaves(
                sketch_matrix, np.arange(len(nodes)), [key[0] % (1 << 63)]
            )
            links = (
                link
                for leaf in leaves
                for link in find_spanning_links(leaf, is_similar)
            )
            return {
                (nodes[root], nodes[idx])
                for root, member in links
                for idx in (root, member)
            }

        return pool(
            [
                *cluster_dfs,
                map_groups(buckets, 1, cluster_bucket, "cluster long, node long"),
            ]
        )

    def _child_paths(self) -> Column:
        """Return a set's child bucket paths. Sampling is seeded by path, so a bucket's sets use the same coordinates."""
        coordinates = (
            F.pmod(F.hash("path", F.lit(branch)), F.lit(NUM_PERMUTATIONS))
            for branch in range(self.branching)
        )
        return F.array(
            *(
                F.xxhash64("path", F.lit(branch), _sketch_token(coordinate))
                for branch, coordinate in enumerate(coordinates)
            )
        )

    def _leaves(
        self, sketches: np.ndarray, bucket: np.ndarray, path: list[int]
    ) -> Iterator[np.ndarray]:
        """Recursively split a bucket that fits in a single task and yield its leaf buckets."""
        if (
            len(bucket) <= self.leaf_size
            or _local_mean_similarity(sketches[bucket]) * self.branching >= 1
        ):
            yield bucket
            return
        for coordinate in np.random.default_rng(path).choice(
            NUM_PERMUTATIONS, self.branching, replace=False
        ):
            tokens = sketches[bucket, coordinate]
            unique_tokens, counts = np.unique(tokens, return_counts=True)
            for token in unique_tokens[counts > 1]:
                yield from self._leaves(
                    sketches, bucket[tokens == token], [*path, coordinate, token]
                )


def _sketch_token(coordinate: Column) -> Column:
    return F.substring("sketch", 2 * coordinate + 1, 2)


def _mean_similarity_agg() -> Column:
    """Estimate a bucket's mean pairwise similarity using sums that support map-side aggregation.

    Each token is assigned a random sign. The expected square of a coordinate's sum of signs is the number of sets
    plus the number of ordered pairs that match at that coordinate.
    """
    count = F.count("*").cast("double")
    sign_sums = [
        F.sum(F.when(F.hash(_sketch_token(F.lit(idx))) < 0, -1.0).otherwise(1.0))
        for idx in range(_SIMILARITY_PROBES)
    ]
    return (sum(total**2 for total in sign_sums) / _SIMILARITY_PROBES - count) / (
        count * (count - 1)
    )


def _local_mean_similarity(sketches: np.ndarray) -> float:
    """Estimate an in-memory bucket's mean pairwise similarity from consecutive pairs of sketches."""
    return (sketches[1:] == sketches[:-1]).mean()
