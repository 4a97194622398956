"""Compute exact link counts within clusters of similar sets without materializing the pairs.

Each cluster is compared in tiles, which return link counts and spanning links. A pair is counted only in the first
cluster that contains it. Two optimizations avoid quadratic cost on huge clusters: sets that differ only in shingles
unique to them are compared once, and sets in the cluster's *core*, whose links to each other are already known, are
compared only with non-core sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.llm.batches import map_groups, replace_columns
from attrsync.llm.shingles import count_overlaps, hash_shingles
from attrsync.operators.joins import lookup
from attrsync.operators.rowsets import get_first_per_key, pool
from attrsync.sources.scratch import materialize

# A shingle set is keyed by its minimum document ID, plus that document's text hash in case the ID is not unique.
SET_KEY = ["node", "version"]

_MEMBER_KEY = ["cluster", *SET_KEY]
_LINKS_SCHEMA = "cluster long, node long, version int, links long, linked_to long"
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ClusterVerifier:
    """Exact verification stage of ``ChosenPathJoin``. See that class for the settings."""

    threshold: float
    shingle_words: int
    tile_sets: int
    tile_shingles: int
    huge_blocks: int

    def links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return rows for each linked set: ``links`` sums to its link count and the ``linked_to`` edges span its class.

        ``members`` lists the sets in each ``cluster`` with their ``size``, ``copies`` and sorted ``earlier`` clusters.
        ``texts`` provides the ``text`` of each set.
        """
        members = materialize(
            self._with_blocks(members, F.col("size"), in_core=F.lit(False))
        )
        members_with_text = members.join(texts, SET_KEY).dropDuplicates(_MEMBER_KEY)
        sets = replace_columns(
            members_with_text, ["text"], self._shingle, "shingles array<long>"
        )
        is_huge = F.col("blocks") > self.huge_blocks
        if members.filter(is_huge).isEmpty():
            return self._check_in_tiles(sets)
        sets = materialize(sets)
        return pool(
            [
                self._check_in_tiles(sets.filter(~is_huge)),
                self._check_by_kind(sets.filter(is_huge)),
            ]
        )

    def _shingle(self, text: bytes | None) -> tuple[np.ndarray]:
        return (hash_shingles(text, self.shingle_words).view(np.int64),)

    def _with_blocks(
        self, sets: DataFrame, shingle_count: Column, in_core: Column
    ) -> DataFrame:
        """Add each set's ``block`` and the number of ``blocks`` to compare it with. Core blocks are numbered last."""

        def count_blocks(condition: Column) -> Column:
            num_sets = F.count_if(condition)
            total_shingles = F.sum(F.when(condition, shingle_count))
            return F.least(
                F.ceil(
                    F.greatest(
                        num_sets / self.tile_sets, total_shingles / self.tile_shingles
                    )
                ),
                num_sets,
            )

        block_counts = sets.groupBy("cluster").agg(
            count_blocks(~in_core).alias("rim_blocks"),
            count_blocks(in_core).alias("core_blocks"),
        )
        non_core_blocks = F.col("rim_blocks")
        core_blocks = F.col("core_blocks")
        node_hash = F.xxhash64("node")
        block_id = (
            F.when(in_core, non_core_blocks + F.pmod(node_hash, core_blocks))
            .otherwise(F.pmod(node_hash, non_core_blocks))
            .alias("block")
        )
        num_blocks = (
            F.when(in_core, non_core_blocks)
            .otherwise(non_core_blocks + core_blocks)
            .alias("blocks")
        )
        return lookup(sets, block_counts, ["cluster"], "inner").select(
            *sets.columns, block_id, num_blocks
        )

    def _check_by_kind(self, sets: DataFrame) -> DataFrame:
        """Verify one representative per ``kind``: a group of equivalent sets, e.g. pages differing in a date or serial number.

        For shingles unique to one set in a cluster, only their count affects similarity. Sets with the same size and
        the same remaining shingles therefore link to the same sets, and either all or none of them link to each other.
        """
        grouped_by_shingle = sets.select(
            *_MEMBER_KEY, F.explode("shingles").alias("shingle")
        ).groupBy("cluster", "shingle")
        set_key_aggs = (F.min(name).alias(name) for name in SET_KEY)
        unique_shingles = grouped_by_shingle.agg(
            F.count("*").alias("sets"), *set_key_aggs
        ).filter("sets = 1")
        sets_with_unique = sets.join(
            unique_shingles.groupBy(*_MEMBER_KEY).agg(
                F.collect_list("shingle").alias("own")
            ),
            _MEMBER_KEY,
            "left",
        )
        reduced_sets = sets_with_unique.withColumn(
            "shingles", F.coalesce(F.array_except("shingles", "own"), "shingles")
        ).drop("own")
        reduced_sets = materialize(
            reduced_sets.withColumn("kind", F.xxhash64("size", "shingles", "earlier"))
        )

        representative = F.min(F.struct(*SET_KEY, "size", "shingles", "earlier")).alias(
            "first"
        )
        groups = reduced_sets.groupBy("cluster", "kind").agg(
            representative, F.sum("copies").alias("copies")
        )
        groups = materialize(groups.select("cluster", "kind", "copies", "first.*"))
        inter_group_links = materialize(self._check_around_core(groups))
        group_totals = groups.join(
            inter_group_links.groupBy(*_MEMBER_KEY).agg(
                F.sum("links").alias("outward")
            ),
            _MEMBER_KEY,
            "left",
        )
        group_totals = group_totals.selectExpr(
            "cluster", "kind", "node AS linked_to", "copies AS kin", "outward"
        )

        is_similar = (
            F.size("shingles") / (2 * F.col("size") - F.size("shingles"))
            >= self.threshold
        )
        intra_group_count = F.when(
            is_similar & (F.size("earlier") == 0), F.col("kin") - F.col("copies")
        ).otherwise(0)
        link_counts = lookup(
            reduced_sets, group_totals, ["cluster", "kind"]
        ).withColumn("links", intra_group_count + F.zeroifnull("outward"))
        return pool(
            [
                link_counts.filter("links > 0").select(*inter_group_links.columns),
                inter_group_links.withColumn("links", F.lit(0)),
            ]
        )

    def _check_around_core(self, sets: DataFrame) -> DataFrame:
        """Verify links, skipping comparisons within each cluster's core (its largest ``family``).

        A family is either the sets with the same first earlier cluster, where their pairs were already counted, or
        the sets near the centroid that have no earlier cluster, which are all linked to each other.
        """
        family = F.coalesce(
            F.get("earlier", 0), F.when(self._is_near_centre(), F.col("cluster"))
        ).alias("family")
        sets = materialize(
            lookup(sets, _compute_centroids(sets), ["cluster"]).select(
                *sets.columns, family
            )
        )
        family_aggs = (
            F.count("*").alias("sets"),
            F.sum("copies").alias("kin"),
            F.min("node").alias("linked_to"),
        )
        family_stats = (
            sets.dropna(subset="family").groupBy("cluster", "family").agg(*family_aggs)
        )
        cores = get_first_per_key(
            family_stats, ["cluster"], [-F.col("sets"), F.col("family")]
        )
        sets_with_core = lookup(sets, materialize(cores), ["cluster", "family"])
        core_links = sets_with_core.filter("family = cluster AND sets > 1").withColumn(
            "links", F.col("kin") - F.col("copies")
        )
        non_core_links = self._check_in_tiles(
            self._with_blocks(
                sets_with_core, F.size("shingles"), in_core=F.isnotnull("kin")
            )
        )
        return pool([non_core_links, core_links.select(*non_core_links.columns)])

    def _is_near_centre(self) -> Column:
        """Return a predicate for sets close enough to the centroid that any two are guaranteed to be linked.

        Sets containing ``a`` and ``b`` of the centroid's ``c`` shingles share at least ``(a - c/2) + (b - c/2)``. A
        link requires an overlap of ``t / (1 + t)`` times the sum of their sizes, so it is sufficient for each set to
        contribute that fraction of its own size.
        """
        overlap_contribution = (
            F.size(F.array_intersect("shingles", "centre")) - F.size("centre") / 2
        )
        return (
            overlap_contribution / F.col("size")
            > self.threshold / (1 + self.threshold) + _ROUNDING_TOLERANCE
        )

    def _check_in_tiles(self, sets: DataFrame) -> DataFrame:
        """Repartition by tile (a pair of blocks to compare) and verify each tile."""
        block_pairs = sets.filter("blocks > 0").withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        tile_key = [
            "cluster",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        ]
        tiles = block_pairs.select(
            *tile_key, "block", *SET_KEY, "copies", "size", "shingles", "earlier"
        )
        sorted_tiles = tiles.repartition("cluster", "low", "high").sortWithinPartitions(
            *tiles.columns[:5]
        )
        return map_groups(sorted_tiles, 3, self._check_tile, _LINKS_SCHEMA)

    def _check_tile(self, key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        (cluster, low_block, high_block), (*scalar_cols, sets, earlier_clusters) = (
            key,
            zip(*rows),
        )
        blocks, nodes, versions, copies, sizes = map(np.array, scalar_cols)
        split_idx = np.count_nonzero(blocks == low_block)
        left = slice(0, split_idx)
        right = slice(0 if low_block == high_block else split_idx, None)
        overlaps = count_overlaps(sets, left, right)
        is_similar = (
            overlaps / (sizes[left, None] + sizes[right] - overlaps) >= self.threshold
        )
        adjacency = np.zeros((len(sets), len(sets)), bool)
        adjacency[left, right] = is_similar & (
            count_overlaps(earlier_clusters, left, right) == 0
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        link_counts = adjacency @ copies
        linked_indices = np.flatnonzero(link_counts)
        roots = {
            idx: root
            for root, idx in find_spanning_links(
                linked_indices, lambda source, candidates: adjacency[source, candidates]
            )
        }
        return (
            (
                cluster,
                nodes[idx],
                versions[idx],
                link_counts[idx],
                nodes[roots.get(idx, idx)],
            )
            for idx in linked_indices
        )


def _compute_centroids(sets: DataFrame) -> DataFrame:
    """Return each cluster's ``centre``: the shingles in a majority of its sets (under twice the mean set size)."""
    shingle_counts = (
        sets.select("cluster", F.explode("shingles").alias("shingle"))
        .groupBy("cluster", "shingle")
        .count()
    )
    cluster_sizes = sets.groupBy("cluster").agg(F.count("*").alias("sets"))
    majority_shingles = lookup(
        shingle_counts, cluster_sizes, ["cluster"], "inner"
    ).filter("2 * count > sets")
    return majority_shingles.groupBy("cluster").agg(
        F.collect_list("shingle").alias("centre")
    )


def find_spanning_links(
    members: np.ndarray, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Pair the first member of each connected component with the others. Visited members are not compared again."""
    while len(members) > 1:
        root, members = members[0], members[1:]
        frontier = [root]
        while frontier and len(members):
            is_neighbor = is_linked(frontier.pop(), members)
            neighbors, members = members[is_neighbor].tolist(), members[~is_neighbor]
            frontier += neighbors
            yield from ((root, member) for member in neighbors)
