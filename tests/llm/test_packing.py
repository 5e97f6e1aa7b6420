from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendscope.llm.cutting_stock import (
    find_best_pattern,
    solve_cutting_stock,
    solve_relaxation,
)
from lendscope.llm.packing import pack, assemble_sequences
from lendscope.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.support import (
    make_prose,
    make_edge_case_texts,
    make_docs_with_invalid_rows,
)
from tests.support import collect_records

END, PAD = 1, 0


@pytest.mark.parametrize(("length", "n_sizes"), [(256, 64), (100, 256)])
def test_every_token_is_packed_once_and_sequences_are_nearly_full(
    spark, length, n_sizes
):
    rng = random.Random(2)
    texts = dict(
        enumerate(
            [
                *(make_prose(rng, rng.randint(1, 12)) for _ in range(400)),
                *make_edge_case_texts(50),
                None,
                "",
            ]
        )
    )
    texts |= {-7: make_prose(rng, 600)} | {
        1000 + n: "the same text" for n in range(200)
    }
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    reference_tokenizer = Tokenizer.from_file(str(path))
    expected_ids = {
        doc_id: [
            *reference_tokenizer.encode(
                texts[doc_id] or "", add_special_tokens=False
            ).ids,
            END,
        ]
        for doc_id in texts
    }

    packed_df = pack(
        make_docs_with_invalid_rows(spark, texts),
        path,
        END,
        sequence_length=length,
        n_sizes=n_sizes,
    )
    actual_ids = defaultdict(list)
    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(collect_records(packed_df), key=lambda chunk: chunk["start"]):
        assert chunk["start"] == len(actual_ids[chunk["doc_id"]])
        assert (
            chunk["length"]
            == len(chunk["ids"])
            == min(length, chunk["doc_tokens"] - chunk["start"])
        )
        assert chunk["doc_tokens"] == len(expected_ids[chunk["doc_id"]])
        assert chunk["ids_crc32"] == zlib.crc32(np.array(chunk["ids"], "<u4"))
        actual_ids[chunk["doc_id"]] += chunk["ids"]
        chunks_by_sequence[chunk["sequence_id"]].append(chunk)
    assert actual_ids == expected_ids
    assert sorted(chunks_by_sequence) == list(range(len(chunks_by_sequence)))
    assert sum(map(len, expected_ids.values())) > 0.97 * length * len(
        chunks_by_sequence
    )

    for sequence in collect_records(assemble_sequences(packed_df, PAD, length)):
        chunks = sorted(
            chunks_by_sequence.pop(sequence["sequence_id"]),
            key=lambda chunk: chunk["offset"],
        )
        *offsets, n_tokens = accumulate(
            (chunk["length"] for chunk in chunks), initial=0
        )
        assert [chunk["offset"] for chunk in chunks] == offsets == sequence["offsets"]
        assert sequence["n_tokens"] == n_tokens <= length
        padding = [] if n_tokens.bit_count() == 1 else [PAD] * (length - n_tokens)
        assert (
            sequence["ids"]
            == [token for chunk in chunks for token in chunk["ids"]] + padding
        )
    assert not chunks_by_sequence


@pytest.mark.parametrize("seed", range(20))
def test_cutting_stock_assigns_every_item_exactly_once(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 60)
    demand = {
        rng.randint(1, capacity): rng.randint(1, 10 ** rng.randint(0, 11))
        for _ in range(rng.randint(1, 40))
    }
    assigned_counts = Counter()
    for pattern, n_bins in solve_cutting_stock(demand, capacity).items():
        assert 0 < sum(pattern) <= capacity
        for size in pattern:
            assigned_counts[size] += n_bins
    assert assigned_counts == demand


def test_cutting_stock_is_optimal_on_first_fit_decreasing_worst_case():
    assert (
        sum(
            solve_cutting_stock({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100).values()
        )
        == 9000
    )


def test_lp_relaxation_matches_textbook_optimum():
    _, n_bins = solve_relaxation(
        np.array([45, 36, 31, 14]), np.array([97, 610, 395, 211]), 100, 1e-9
    )
    assert n_bins.sum() == pytest.approx(452.25)


@pytest.mark.parametrize("seed", range(5))
def test_knapsack_matches_brute_force(seed):
    sizes = np.array([11, 7, 5, 3])
    prices = np.random.default_rng(seed).uniform(-0.2, 1, 4)
    best_value, pattern = find_best_pattern(sizes, prices, 23)
    assert pattern @ sizes <= 23
    assert pattern @ prices == pytest.approx(best_value)
    feasible_patterns = (
        counts for counts in product(range(8), repeat=4) if sizes @ counts <= 23
    )
    assert best_value == pytest.approx(
        max(prices @ counts for counts in feasible_patterns)
    )
