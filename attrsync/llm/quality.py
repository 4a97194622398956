"""Text quality filters: a table of thresholds compiled into a single projection of built-in functions.

No shuffle or UDF is needed, so the cost is one scan, with ``O(n log n)`` work for a text of ``n`` words.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.llm.expressions import WORD_PATTERN, bind, null_to_empty

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have not or an
    der die und den von zu das sich mit des auf für ist im nicht dem ein eine
    de la le et les en un du une que est pour par dans avec qui pas sur au
    el y los las se del por con no una su para es al lo
    """.split())

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_letterless_words",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Maps each ratio to its (numerator, denominator) counts. A zero denominator gives a ratio of 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds ``[least, most]`` that a text must meet on ``measure``, one of ``COUNTS`` or ``RATIOS``."""

    measure: str
    least: float = 0
    most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(f"unknown measure {self.measure!r}")


THRESHOLDS = (
    Threshold("n_words", least=50),
    Threshold("mean_word_length", least=3, most=10),
    Threshold("symbol_ratio", most=0.1),
    Threshold("stop_word_ratio", least=0.02),
    Threshold("letterless_word_ratio", most=0.2),
    Threshold("repeat_word_ratio", most=0.5),
    Threshold("capital_ratio", most=0.4),
    Threshold("dup_line_ratio", most=0.5),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` and ``RATIOS`` metrics for each row's ``text``, plus ``failed_rules`` and ``kept``.

    Lines are split on ``\\n`` and counted only if they contain a word. ``n_dup_lines`` counts duplicates of an earlier
    line, and ``n_repeat_words`` counts the words in trigrams that occur more than once. Stop words match in lowercase
    or capitalized form.

    Null text is treated as empty, with all metrics 0. Each row is evaluated independently and in full, so duplicate
    rows get the same result and empty input gives empty output. Existing columns with the same names are overwritten.
    """

    def apply_thresholds(counts: Column) -> Column:
        metrics = {name: counts[name] for name in COUNTS}
        for name, (numerator, denominator) in RATIOS.items():
            metrics[name] = F.coalesce(
                F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
            )
        failures = (
            F.when(~metrics[rule.measure].between(rule.least, rule.most), rule.measure)
            for rule in thresholds
        )
        failed_rules = F.array_compact(F.array(*failures).cast("array<string>"))
        metrics |= {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
        return F.struct(*(value.alias(name) for name, value in metrics.items()))

    result = bind(_compute_counts(null_to_empty("text"), stop_words), apply_thresholds)
    # Unlike a plain struct, ``inline`` stops the optimizer from recomputing every metric for a downstream filter.
    return docs.drop(*COUNTS, *RATIOS, "failed_rules", "kept").select(
        "*", F.inline(F.array(result))
    )


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_letterless_words": F.size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•‣◦▪")
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        F.struct(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
            lines.alias("lines"),
        ),
        build_counts,
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Sorting hashes finds candidates; only those are compared as text."""

    def pack_hash_and_index(third_word: Column, i: Column) -> Column:
        return F.shiftleft(F.xxhash64(words[i], words[i + 1], third_word), 32) + i

    def unpack_trigram(packed: Column) -> Column:
        i = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        )

    trigrams = F.transform(F.slice(words, 3, F.size(words)), pack_hash_and_index)
    candidates = F.transform(
        _filter_duplicates_by_key(trigrams, lambda packed: F.shiftright(packed, 32)),
        unpack_trigram,
    )
    starts = _filter_duplicates_by_key(candidates, lambda trigram: trigram["words"])[
        "at"
    ]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
        )
    )


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The items' natural ordering must sort by key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return bind(F.sort_array(items), filter_adjacent_duplicates)
