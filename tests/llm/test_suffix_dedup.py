from __future__ import annotations

import random
import re
from bisect import bisect_left

import numpy as np
import pytest

from lendscope.llm.multikey_sort import multikey_ranks
from lendscope.llm.suffix_dedup import remove_repeats, find_repeated_spans
from tests.llm.support import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    make_junk_text,
    make_prose,
    make_edge_case_texts,
    make_docs_with_invalid_rows,
)


def deduplicate_brute_force(texts: dict, min_bytes: int) -> dict:
    """Return the removed spans and remaining bytes for each document."""
    seen_windows, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + min_bytes]
            for start in range(len(data) - min_bytes + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        seen_windows.update(windows)
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes
    return result


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(4)
    corpus = (
        [make_prose(rng) for _ in range(60)]
        + [make_junk_text(rng) for _ in range(10)]
        + make_edge_case_texts(100)
    )
    boilerplate = make_prose(rng, 2)
    for _ in range(200):
        source = rng.choice(corpus[:70])
        start = rng.randrange(300)
        substring = source[
            start : start + rng.choice([20, 45, 48, 49, 50, 51, 52, 80, 400])
        ]
        corpus.append(
            rng.choice(["", make_prose(rng, 1)])
            + substring
            + rng.choice(["", boilerplate, boilerplate + make_prose(rng, 1)])
        )
    corpus += ["".join(rng.choices("ab\0", [30, 1, 1], k=300)) for _ in range(20)]
    corpus += [corpus[0]] * 30 + [
        "a" * 5000,
        "a" * 50,
        "\0" * 70,
        "\0" * 60,
        None,
        "",
        make_prose(rng, 3000) + boilerplate,
    ]
    return dict(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(corpus)), corpus))


@pytest.mark.parametrize(
    ("size", "part_bytes"), [(50, 8_000_000), (50, 8_000), (7, 40_000), (1, 200_000)]
)
def test_dedup_matches_brute_force_with_one_or_many_buckets(
    spark, texts, size, part_bytes
):
    result = collect_by_id(
        remove_repeats(
            make_docs_with_invalid_rows(spark, texts),
            min_bytes=size,
            part_bytes=part_bytes,
        )
    )
    actual = {
        doc_id: (
            [(span["start"], span["end"]) for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for doc_id, row in result.items()
    }
    assert actual == deduplicate_brute_force(texts, size)
    assert_columns_preserved(result.values())


def test_matches_respect_document_boundaries_and_ignore_intra_document_repeats(spark):
    docs = documents(
        spark, [(1, "abcd"), (2, "efgh"), (3, "cdef cdef"), (4, "xefghabcdy")]
    ).coalesce(1)
    assert find_repeated_spans(docs, min_bytes=4).collect() == [(4, [(1, 9)])]


def test_multibyte_characters_split_by_a_span_are_dropped_from_text(spark):
    result = collect_by_id(
        remove_repeats(documents(spark, [(1, "abcdé"), (2, "<abcdè>")]), min_bytes=4)
    )
    assert (result[2]["kept_bytes"], result[2]["text"]) == (b"<\xa8>", "<>")
    assert result[1]["text"] == "abcdé"


@pytest.mark.parametrize(
    ("n_strings", "width"), [(0, 5), (1, 3), (9, 0), (3000, 1), (3000, 21)]
)
def test_multikey_quicksort_ranks_match_builtin_sort(n_strings, width):
    matrix = np.random.default_rng(0).choice(
        np.array([0, 1, 255], np.uint8), (n_strings, width), p=[0.9, 0.05, 0.05]
    )
    strings = [row.tobytes() for row in matrix]
    sorted_strings = sorted(strings)
    assert multikey_ranks(matrix).tolist() == [
        bisect_left(sorted_strings, string) for string in strings
    ]
