"""Merkle tree document fingerprints: equal root hashes mean equal texts, and differing subtrees locate the edits.

The levels of the tree are document, section, paragraph and sentence, with sentences as the leaves. A paragraph is a
line plus any trailing blank lines. A section ends at a blank line, before a Markdown heading, or after a paragraph
whose digest marks a boundary (content-defined chunking). All boundaries depend only on nearby content, so an insertion
changes only the branch that contains it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame

from attrsync.llm.batches import replace_columns

# (digest, start, end), plus children for non-leaf nodes. Offsets are in code points and the end is exclusive.
Node = tuple[bytes, int, int] | tuple[bytes, int, int, Sequence["Node"]]

_PARAGRAPH_PATTERN = re.compile(r"(?=.)[^\n]*+(?:\n(?:[ \t\r]*+\n)*+)?", re.DOTALL)
_SENTENCE_PATTERN = re.compile(
    r"(?=.)(?:[^.!?。！？]++|[.!?](?!\s))*+.?\s*+", re.DOTALL
)
_PARAGRAPHS_PER_SECTION = 8
_DIGEST_BYTES = 16

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_NODE_FIELDS = "digest: binary, start: long, end: long"
_SECTION_SCHEMA = f"struct<{_NODE_FIELDS}, paragraphs: array<struct<{_NODE_FIELDS}, sentences: array<struct<{_NODE_FIELDS}>>>>>"
_TREE_SCHEMA = f"struct<{_NODE_FIELDS}, sections: array<{_SECTION_SCHEMA}>>"


def fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the ``text`` column with ``fingerprint`` (the hex root hash) and ``tree`` (the Merkle tree, for storage).

    Null text is treated as empty. Each row is hashed independently, without truncation or normalization, so duplicate
    rows get equal fingerprints and empty input produces empty output. Other columns pass through unless they share a
    name with an output column.
    """
    return replace_columns(
        docs, [text], _compute_fingerprint, f"fingerprint string, tree {_TREE_SCHEMA}"
    )


def compare_trees(df: DataFrame, old: str, new: str) -> DataFrame:
    """Replace two columns of stored trees with their ``likeness`` score and the ``removed`` and ``added`` ranges.

    ``likeness`` is the fraction of code points across both texts that belong to shared sentences, from 0 to 1.
    ``removed`` refers to the old text and ``added`` to the new one. Moved text does not count as an edit, although it
    changes the root hash. A null tree is treated as the tree of an empty text.
    """
    return replace_columns(
        df,
        [old, new],
        _compare_stored_trees,
        f"likeness double, removed {_SPANS_SCHEMA}, added {_SPANS_SCHEMA}",
    )


def compare_versions(docs: DataFrame, text: str, versions: Sequence[str]) -> DataFrame:
    """Fingerprint a text and other versions of it in the same row, and compare them without storing the trees.

    The text columns are replaced with ``fingerprint`` and, for each version, ``<version>_fingerprint``, ``_likeness``,
    ``_removed`` and ``_added``. See ``fingerprint`` and ``compare_trees`` for details.
    """
    fields = {
        "fingerprint": "string",
        "likeness": "double",
        "removed": _SPANS_SCHEMA,
        "added": _SPANS_SCHEMA,
    }
    schema = ", ".join(
        f"`{version}_{name}` {data_type}"
        for version in versions
        for name, data_type in fields.items()
    )
    return replace_columns(
        docs, [text, *versions], _compare_texts, f"fingerprint string, {schema}"
    )


def build_tree(text: str | None) -> Node:
    """Build the Merkle tree of a text. The leaves cover the text without gaps."""
    text = text or ""
    sections, paragraphs = [], []
    for match in _PARAGRAPH_PATTERN.finditer(text):
        offset, sentences = match.start(), []
        for sentence in _SENTENCE_PATTERN.findall(match[0]):
            digest = blake2b(sentence.encode(), digest_size=_DIGEST_BYTES).digest()
            sentences.append((digest, offset, offset + len(sentence)))
            offset += len(sentence)
        paragraphs.append(_build_parent_node(sentences, b"paragraph"))
        is_explicit_boundary = (
            match[0].count("\n") > 1
            or text.startswith(("# ", "##"), offset)
            or offset == len(text)
        )
        if is_explicit_boundary or paragraphs[-1][0][0] % _PARAGRAPHS_PER_SECTION == 0:
            sections.append(_build_parent_node(paragraphs, b"section"))
            paragraphs = []
    return _build_parent_node(sections, b"document")


def _build_parent_node(children: Sequence[Node], level: bytes) -> Node:
    digest = blake2b(
        b"".join([child[0] for child in children]),
        digest_size=_DIGEST_BYTES,
        person=level,
    ).digest()
    return (
        (digest, children[0][1], children[-1][2], children)
        if children
        else (digest, 0, 0, children)
    )


def diff_trees(
    old: Node, new: Node
) -> tuple[float, list[tuple[int, int]], list[tuple[int, int]]]:
    """Return the similarity, removed ranges and added ranges. Only unmatched subtrees are traversed."""
    old_nodes, new_nodes = [old], [new]
    for _ in range(3):
        old_nodes, new_nodes = (
            [child for node in unmatched for child in node[3]]
            for unmatched in _find_unmatched_nodes(old_nodes, new_nodes)
        )
    removed, added = map(
        _merge_leaf_ranges, _find_unmatched_nodes(old_nodes, new_nodes)
    )
    edited_length = sum(end - start for start, end in (*removed, *added))
    return 1 - edited_length / max(old[2] + new[2], 1), removed, added


def _find_unmatched_nodes(
    old_nodes: Sequence[Node], new_nodes: Sequence[Node]
) -> tuple[list[Node], list[Node]]:
    """Match nodes one-to-one by digest and return the unmatched nodes on each side."""

    def subtract_nodes(
        nodes: Sequence[Node], other_nodes: Sequence[Node]
    ) -> list[Node]:
        digest_counts = Counter(node[0] for node in other_nodes)
        unmatched = []
        for node in nodes:
            if digest_counts.get(node[0]):
                digest_counts[node[0]] -= 1
            else:
                unmatched.append(node)
        return unmatched

    return subtract_nodes(old_nodes, new_nodes), subtract_nodes(new_nodes, old_nodes)


def _merge_leaf_ranges(leaves: Sequence[Node]) -> list[tuple[int, int]]:
    starts = {leaf[1] for leaf in leaves}
    ends = {leaf[2] for leaf in leaves}
    return list(zip(sorted(starts - ends), sorted(ends - starts)))


def _compute_fingerprint(text: str | None) -> tuple:
    tree = build_tree(text)
    return tree[0].hex(), tree


def _compare_texts(text: str | None, *versions: str | None) -> tuple:
    tree = build_tree(text)
    comparisons = (
        (version_tree[0].hex(), *diff_trees(tree, version_tree))
        for version_tree in map(build_tree, versions)
    )
    return sum(comparisons, (tree[0].hex(),))


def _compare_stored_trees(old: dict | None, new: dict | None) -> tuple:
    def deserialize_node(node: dict) -> Node:
        digest, start, end, *child_lists = node.values()
        return (
            digest,
            start,
            end,
            *(
                [deserialize_node(child) for child in children]
                for children in child_lists
            ),
        )

    return diff_trees(
        *(deserialize_node(tree) if tree else build_tree("") for tree in (old, new))
    )
