"""Batch tokenization with a word-level cache, so that each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Pre-tokenizer split pattern of BPE tokenizers that drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_MAX_CACHE_BYTES = 72 << 20
_CACHE_ENTRY_OVERHEAD = 110
_WORDS_PER_BATCH = 128

_WHITESPACE_BYTES = b" \t\n\r"
# UTF-8 lead bytes that never start a whitespace character. Multi-byte whitespace starts with C2 or E1 to E3.
_NON_WHITESPACE_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_WORD_START_PATTERN = re.compile(
    b"[%s][%s]" % (_WHITESPACE_BYTES, re.escape(_NON_WHITESPACE_BYTES))
)

# Byte class bit flags. In each pair of classes that marks a split, the first is one bit below the second.
_SPACE, _SOLID, _LETTER, _STOP = 1, 2, 4, 8
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(_WHITESPACE_BYTES)], _BYTE_CLASSES[list(_NON_WHITESPACE_BYTES)] = (
    _SPACE,
    _SOLID,
)
_BYTE_CLASSES[
    [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
] |= _LETTER
_BYTE_CLASSES[list(b".,!#$%&*")] |= _STOP


@dataclass(frozen=True)
class Vocabulary:
    """The path of a ``tokenizers`` definition file and the end-of-document token ID.

    No special tokens are added, and special token strings in the input are treated as plain text. The file is read
    on the driver, so executors do not need a copy.
    """

    path: str
    end_id: int

    @classmethod
    def named(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Create a vocabulary for the file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), end_id)

    def encoder(self, spark: SparkSession) -> Callable[[pa.Array], pa.ListArray]:
        """Return an executor-side function that tokenizes texts and appends ``end_id``. Nulls are treated as empty."""
        # Workers reuse broadcast values across tasks, so storing the encoder there caches it per worker.
        broadcast = spark.sparkContext.broadcast(
            {"definition": Path(self.path).read_text(encoding="utf-8")}
        )

        def encode(texts: pa.Array) -> pa.ListArray:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = CachingWordEncoder(
                    broadcast.value["definition"]
                )
            return broadcast.value["encoder"].encode(texts, self.end_id)

        return encode


class CachingWordEncoder:
    """Splits texts at the tokenizer's own word boundaries and caches the token IDs of each chunk.

    If the tokenizer is not known to split on words, each text is encoded whole, so the IDs always match the library's.
    """

    def __init__(self, definition: str) -> None:
        # Each task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._wordwise = _splits_on_word_boundaries(json.loads(definition))
        self._known: dict[bytes, bytes] = {}
        self._remembered = 0

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = texts.buffers()
        text_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = data[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]
        is_split = np.zeros(len(data) + 1, bool)
        if self._wordwise:
            # Split before whitespace that precedes non-whitespace, and between a letter and punctuation.
            byte_classes = np.frombuffer(
                data.to_pybytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
            )
            pair_flags = byte_classes[:-1] & (byte_classes[1:] >> 1)
            is_split[:-2] = pair_flags & _SPACE
            is_split[1:-1] |= (pair_flags & _LETTER).astype(bool)
            # Do not split before a text's last byte: the lookahead byte belongs to the next text.
            is_split[text_offsets - 1] = False
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, [None, pa.py_buffer(splits), data]
        )
        words = chunks.dictionary_encode()
        _, id_offsets, token_ids = (
            self._ids_of(words.dictionary).take(words.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(id_offsets, np.int64, len(splits))[
                np.searchsorted(splits, text_offsets)
            ]
            // 4
        )
        terminated_ids = np.insert(
            np.frombuffer(token_ids, np.int32, token_offsets[-1]),
            token_offsets[1:],
            end_id,
        )
        return pa.ListArray.from_arrays(
            (token_offsets + np.arange(len(token_offsets))).astype(np.int32),
            terminated_ids,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(self._known.get, words))
        batchable, unbatchable = [], []
        for idx in [idx for idx, word_ids in enumerate(token_ids) if word_ids is None]:
            (
                batchable
                if self._wordwise and _WORD_START_PATTERN.match(words[idx])
                else unbatchable
            ).append(idx)
        batches = [
            batchable[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(batchable), _WORDS_PER_BATCH)
        ]
        for indices in (*batches, *([idx] for idx in unbatchable)):
            new_words = [words[idx] for idx in indices]
            encoded = self._encode_chain([word.decode() for word in new_words])
            for idx, word_ids in zip(indices, encoded):
                token_ids[idx] = word_ids
            # Frequent words are cached early, so nothing is evicted once the cache is full.
            if self._remembered < _MAX_CACHE_BYTES:
                self._known.update(zip(new_words, encoded))
                self._remembered += sum(
                    map(len, new_words + encoded)
                ) + _CACHE_ENTRY_OVERHEAD * len(new_words)
        return pa.array(token_ids, pa.large_binary())

    def _encode_chain(self, chunks: list[str]) -> list[bytes]:
        """Return each chunk's token IDs. Concatenating the chunks keeps their boundaries and saves call overhead."""
        encoding = self._tokenizer.encode("".join(chunks), add_special_tokens=False)
        data = np.array(encoding.ids, np.int32).tobytes()
        offsets = encoding.offsets
        boundaries = [
            4 * bisect_left(offsets, (start,))
            for start in accumulate(map(len, chunks[:-1]))
        ]
        return [
            data[start:stop] for start, stop in pairwise([0, *boundaries, len(data)])
        ]


def _splits_on_word_boundaries(definition: dict) -> bool:
    """Return whether the tokenizer splits on a known word pattern and no earlier step crosses word boundaries."""
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    first = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
    if first == {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }:
        safe_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    elif not (
        first.get("type") == "ByteLevel"
        and first.get("use_regex", True)
        and not first["add_prefix_space"]
    ):
        return False
    only_special = all(token["special"] for token in definition["added_tokens"])
    steps = normalizer.get("normalizers", [normalizer])
    return (
        only_special
        and not definition["model"].get("dropout")
        and all(step in safe_normalizers for step in steps)
    )
