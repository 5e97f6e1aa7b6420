"""Helpers for building small test corpora. All text, including the junk text, is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from hashlib import sha256
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import create_small_dataframe
from tests.support import collect_records

_SYLLABLES = ["ta", "ri", "on", "mel", "su", "ké", "vor", "in", "da", "lü", "pe", "ash"]
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(WORDS) + 3)))

# Fragments on which tokenizers and splitters tend to disagree.
_EDGE_CASE_FRAGMENTS = [
    *(
        "'s",
        "'re",
        "'ll",
        "'",
        "'r",
        "'S",
        "a",
        "e",
        "word",
        "É",
        "İ",
        "Σ",
        "ß",
        "中",
        "😀",
        "́",
        "1",
        "²",
        "42",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "　",
        ".",
        ",",
        "!",
        "#",
        "<|endoftext|>",
    ),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "part",
    "row",
    "label",
    "n",
    "size",
    "spans",
    "verdict",
    "class_id",
    "start",
    "content",
    "odd.name",
)


def words(rng: random.Random, n_words: int) -> list[str]:
    return rng.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)


def make_prose(rng: random.Random, n_sentences: int = 12) -> str:
    sentences = [
        " ".join(words(rng, rng.randint(5, 14))).capitalize() + "."
        for _ in range(n_sentences)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).rstrip()


def make_junk_text(rng: random.Random) -> str:
    """Generate low-quality text: symbol-heavy, all caps, a pipe-delimited menu, or highly repetitive."""
    sampled_words = words(rng, rng.randint(70, 200))
    return rng.choice(
        [
            " ".join(word + rng.choice("#*$%&") * 3 for word in sampled_words),
            "!! ".join(sampled_words).upper(),
            " | ".join(sampled_words),
            " ".join(word for word in sampled_words[:6] for _ in range(20)),
        ]
    )


def make_edge_case_texts(n_texts: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(n_texts)
    ]


def make_labelled_texts(n_texts: int, seed: int) -> list[tuple[int, str, int]]:
    """Generate (id, text, label) rows: about 25% junk text (label 0) and the rest prose (label 1)."""
    rng = random.Random(seed)
    prose_mask = [rng.random() >= 0.25 for _ in range(n_texts)]
    return [
        (
            i,
            make_prose(rng, rng.randint(12, 30)) if is_prose else make_junk_text(rng),
            int(is_prose),
        )
        for i, is_prose in enumerate(prose_mask)
    ]


def merkle_root(text: str | None) -> str:
    """Compute a text's fingerprint in pure Python, as a reference implementation."""

    def digest(*lines: str) -> str:
        return sha256("\n".join(lines).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sections[-1].append(
            digest("clauses", *map(digest, re.split("(?<=[.,;:!?]) ", line)))
        )
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "sections", *(digest("paragraphs", *section) for section in sections if section)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, label int")


def make_docs_with_invalid_rows(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build documents with conflicting columns, plus null-ID and duplicate-ID rows that corpus operators must ignore."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    invalid_rows = [
        (None, text),
        (None, None),
        (doc_id, text),
        (doc_id, text[:-1]),
        (doc_id, None),
    ]
    return with_conflicting_columns(documents(spark, [*texts.items(), *invalid_rows]))


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_columns_preserved(records: Iterable[Mapping]) -> None:
    assert {
        record[name] for record in records for name in CONFLICTING_COLUMN_NAMES
    } == {"mine"}


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    records = collect_records(df)
    assert len({record["doc_id"] for record in records}) == len(records)
    return {record["doc_id"]: record for record in records}
