from __future__ import annotations

import random
from collections import defaultdict

import pytest

from lendscope.llm.line_dedup import (
    apply_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from tests.llm.support import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    make_docs_with_invalid_rows,
)


def brute_force_line_dedup(
    texts: dict, min_documents: int, min_chars: int, keep_first: bool
) -> dict:
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    occurrences_by_key = defaultdict(list)
    for doc_id in sorted(lines_by_doc):
        for position, line in enumerate(lines_by_doc[doc_id]):
            occurrences_by_key[line.encode().strip().lower().decode()].append(
                (doc_id, position)
            )
    dropped = {
        occurrence
        for key, occurrences in occurrences_by_key.items()
        if len(key) >= min_chars
        and len({doc_id for doc_id, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    retained_by_doc = {
        doc_id: [line for i, line in enumerate(lines) if (doc_id, i) not in dropped]
        for doc_id, lines in lines_by_doc.items()
    }
    return {
        doc_id: (
            len(lines_by_doc[doc_id]),
            len(lines_by_doc[doc_id]) - len(lines),
            "\n".join(lines),
        )
        for doc_id, lines in retained_by_doc.items()
    }


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(3)

    def make_line() -> str:
        text = rng.choice(
            [
                "everywhere",
                "",
                "é",
                "É",
                "x\xa0",
                *(f"line {rng.randrange(120)}" for _ in range(8)),
            ]
        )
        return (
            rng.choice(["", " ", "\t\x0b"])
            + rng.choice([text, text.upper()])
            + rng.choice(["", "\r", " \x0c"])
        )

    synthetic_texts = {
        doc_id: "\n".join(make_line() for _ in range(rng.randint(1, 12)))
        for doc_id in range(-20, 280)
    }
    return synthetic_texts | {
        300: None,
        301: "",
        302: "\n",
        303: "only here\n" * 30,
        304: "everywhere\nown\n" * 3000,
    }


@pytest.mark.parametrize(
    ("min_documents", "min_chars", "keep_first"),
    [(10, 1, False), (10, 2, True), (1, 0, True)],
)
def test_matches_brute_force_when_keys_span_batches_and_partitions(
    spark, texts, min_documents, min_chars, keep_first
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    docs_df = make_docs_with_invalid_rows(session, texts)
    result = collect_by_id(
        drop_repeated_lines(
            docs_df,
            min_documents=min_documents,
            min_chars=min_chars,
            keep_first=keep_first,
        )
    )
    actual = {
        doc_id: (row["n_lines"], row["n_dropped"], row["text"])
        for doc_id, row in result.items()
    }
    assert actual == brute_force_line_dedup(texts, min_documents, min_chars, keep_first)
    assert_columns_preserved(result.values())


def test_bitmaps_are_compact_and_built_only_for_documents_with_dropped_lines(spark):
    unique_text = "\n".join(map(str, range(50_000)))
    docs_df = documents(
        spark, [(1, f"{unique_text}\nfooter"), (2, "footer\nstays"), (3, "untouched")]
    )
    bitmaps_df = build_keep_bitmaps(docs_df, min_documents=2)
    sizes = {
        doc_id: len(row["keep_bitmap"])
        for doc_id, row in collect_by_id(bitmaps_df).items()
    }
    assert sizes.keys() == {1, 2} and max(sizes.values()) < 100
    assert sorted(apply_bitmaps(docs_df, bitmaps_df, details=False).collect()) == [
        (1, unique_text),
        (2, "stays"),
        (3, "untouched"),
    ]
