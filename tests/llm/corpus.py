"""Corpus test helpers: synthetic prose, small document DataFrames, and edge cases every operator must handle."""

import random

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "é😀\u00a0名\x0b\x1c\0",
    "a" * 30_000,
    "to be " * 400,
]


def generate_prose(num_words, seed):
    """Generate sentences and paragraphs of synthetic words mixed with stop words."""
    rng = random.Random(seed)

    def generate_word():
        word = "".join(
            rng.choices(
                ["ba", "ne", "ri", "so", "tu", "lé", "mo", "ka", "vi", "ü"],
                k=rng.randint(2, 4),
            )
        )
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 4, 4, 1])[0]
        return (
            rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else word
        ) + separator

    return "".join(generate_word() for _ in range(num_words)).rstrip(" ,.\n") + "."


def documents(spark, texts):
    """Build a multi-partition DataFrame of documents from ``texts``, with IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
    ).repartition(3)


def collect_by_id(df, key="doc_id"):
    """Collect the rows of ``df`` as dictionaries indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def uses_python(df):
    """Return whether the physical plan of ``df`` runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("EvalPython", "InPandas", "InArrow"))
