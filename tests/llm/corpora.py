"""Builders for small test corpora. All words, names, numbers and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from granary.operators.sets import create_literal_df

_SYLLABLES = (
    "ba",
    "de",
    "fo",
    "gu",
    "ké",
    "ma",
    "no",
    "pe",
    "ra",
    "su",
    "to",
    "vü",
    "we",
    "za",
)
WORDS = [
    "".join(syllables)
    for length in (1, 2, 3)
    for syllables in product(_SYLLABLES, repeat=length)
]
_CUMULATIVE_WEIGHTS = list(accumulate(1 / rank for rank in range(5, len(WORDS) + 5)))

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "document",
    "row",
    "id",
    "kept",
    "kind",
    "label",
    "original",
    "path",
    "score",
    "shingle",
    "spans",
    "words",
)


def prose(seed: int, n_words: int = 80) -> str:
    """Generate text by sampling words from a Zipf distribution. Different seeds produce unrelated texts."""
    return " ".join(
        random.Random(seed).choices(WORDS, cum_weights=_CUMULATIVE_WEIGHTS, k=n_words)
    )


def reworded(text: str, seed: int, changes: int = 1) -> str:
    """The text with some words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), changes):
        words[index] = "".join(rng.choices("hjqxy", k=6))
    return " ".join(words)


def misspelt(text: str, seed: int, typos: int = 1, replaced: int = 1) -> str:
    """Misspell ``typos`` randomly chosen words by substituting one letter for ``replaced`` characters in each."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), typos):
        offset = rng.randrange(len(words[index]))
        words[index] = f"{words[index][:offset]}q{words[index][offset + replaced :]}"
    return " ".join(words)


LONG_TEXT = prose(-1_000, 100_000)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n"),
    (9004, "?! ..."),
    (9005, LONG_TEXT),
    (9006, "x" * 50_000),
    (9007, "\U0001f33e ÀÉ 收获 \0 end"),
    (9008, prose(9008)),
    (9008, prose(9008)),
    (9009, prose(9009)),
    (9009, prose(9010)),
    (None, prose(9011)),
    (None, None),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition ``documents`` DataFrame with null metadata columns, plus ``CONFLICTING_COLUMNS``."""
    df = create_literal_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))).repartition(
        3
    )


def labels(spark: SparkSession, rows: Iterable[tuple[int, int]]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, label int")


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    roots = list(range(n_nodes))
    for src, dst in edges:
        new_root, old_root = sorted((roots[src], roots[dst]))
        roots = [new_root if root == old_root else root for root in roots]
    return roots


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow"))
