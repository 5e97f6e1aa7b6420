"""Tests for token counting, encoding and decoding against the reference tokenizer libraries."""

from __future__ import annotations

import base64
import json
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendscope.llm import byte_bpe
from lendscope.llm.arrays import mix64
from lendscope.llm.blocks import TextBlock
from lendscope.llm.perfect_hash import PerfectHash
from lendscope.llm.pre_tokens import BYTE_LEVEL_PATTERN, PreTokenCache, byte_level_cuts
from lendscope.llm.token_counts import TokenCountTable, count_tokens
from lendscope.llm.tokenizer_files import (
    load_tokenizer,
    read_definition,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_prose,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_records

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(1)
    texts = [
        *make_edge_case_texts(1500),
        *(make_prose(rng) for _ in range(30)),
        None,
        "",
        make_prose(rng, 8000),
        "ab" * 5000,
    ]
    return [*enumerate(texts), (None, "no id"), (5, "an id twice"), (5, "an id twice")]


@pytest.fixture(scope="module")
def library_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split, resolve_tokenizer_path(BPE_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.load_vocabulary(resolve_tokenizer_path(BPE_RANKS_FILE).read_bytes())


@pytest.mark.parametrize(
    ("name", "entries"),
    [
        ("word_bpe_49k.json", 200_000),
        ("word_bpe_49k.json", 0),
        ("byte_bpe_50k.json", 50),
    ],
)
def test_token_counts_match_reference_for_any_lookup_table_size(
    spark, rows, name, entries
):
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_tokens", F.lit("replaced")
    )
    result = collect_records(
        count_tokens(docs, resolve_tokenizer_path(name), table_entries=entries)
    )
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    assert len(result) == len(rows)
    assert [row["n_tokens"] for row in result] == [
        len(reference_tokenizer.encode(row["text"] or "", add_special_tokens=False))
        for row in result
    ]
    assert_columns_preserved(result)


def test_counting_and_encoding_do_not_shuffle(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert "Exchange" not in get_physical_plan(
        count_tokens(docs, resolve_tokenizer_path("word_bpe_49k.json"))
    )
    assert "Exchange" not in get_physical_plan(
        byte_bpe.encode(docs, resolve_tokenizer_path(BPE_RANKS_FILE))
    )


def test_token_ids_match_reference_and_round_trip(spark, rows, library_encoding):
    encoded_df = byte_bpe.encode(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(BPE_RANKS_FILE),
    )
    result = collect_records(
        byte_bpe.decode(encoded_df, resolve_tokenizer_path(BPE_RANKS_FILE))
    )
    assert len(result) == len(rows)
    for row in result:
        assert row["ids"] == library_encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert_columns_preserved(result)

    for row in collect_records(
        byte_bpe.round_trip(encoded_df, resolve_tokenizer_path(BPE_RANKS_FILE))
    ):
        assert row["packed_ids"] == np.array(row["ids"], "<u4").tobytes()
        assert row["decoded"] == (row["text"] or "").encode()


@settings(deadline=None, database=None)
@given(st.lists(st.text(), max_size=5))
def test_encoding_matches_reference_for_arbitrary_text(
    vocabulary, library_encoding, texts
):
    ids = vocabulary.encode(TextBlock.of(pa.array(texts, pa.string())))
    assert ids.to_pylist() == [library_encoding.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_by_pre_token_matches_encoding_whole_texts(name):
    texts = [
        *make_edge_case_texts(3000),
        *(f"a{chr(code_point)}. " for code_point in [*range(0x300), 0x2028, 0x10FFFF]),
    ]
    ids = load_tokenizer(read_definition(resolve_tokenizer_path(name))).encode(
        TextBlock.of(pa.array(texts))
    )
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    assert ids.to_pylist() == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pre_tokens_equal_regex_matches():
    texts = make_edge_case_texts(5000)
    block = TextBlock.of(pa.array(texts))
    pre_tokens = block.pieces(np.flatnonzero(byte_level_cuts(block))).to_pylist()
    assert pre_tokens == [
        match.encode()
        for text in texts
        for match in regex.findall(BYTE_LEVEL_PATTERN, text)
    ]


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(vocabulary):
    assert vocabulary.decode(
        pa.array([None, []], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b""]
    for unknown_id in (-1, 60_000):
        with pytest.raises(ValueError, match=f"no token {unknown_id}"):
            vocabulary.decode(pa.array([[1, unknown_id]], pa.list_(pa.int32())))


@pytest.mark.parametrize("n_keys", [1, 2, 3, 17, 60_000])
def test_perfect_hash_is_minimal(n_keys):
    keys = mix64(np.arange(n_keys))
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert set(perfect_hash.slots(mix64(keys))) <= set(range(n_keys))


def test_token_count_lookup_finds_only_stored_keys():
    hashes = mix64(np.arange(5000))
    token_counts = np.arange(5000) % 300
    table = TokenCountTable.of(hashes, token_counts)
    assert (
        table.look_up(hashes).tolist()
        == np.where(token_counts < 255, token_counts, -1).tolist()
    )
    assert set(table.look_up(mix64(hashes))) == {-1}


def test_pre_token_cache_stays_bounded_and_returns_correct_values():
    cache = PreTokenCache(
        lambda pre_tokens: [pre_token.upper() for pre_token in pre_tokens], capacity=100
    )
    for start in range(0, 1000, 25):
        pre_tokens = [b"x%d" % number for number in range(start, start + 50)]
        assert cache.get(pa.array(pre_tokens)) == [
            pre_token.upper() for pre_token in pre_tokens
        ]
        assert len(cache) <= 150


def test_rejects_tokenizer_with_unsupported_pre_tokenizer(tmp_path):
    definition = json.loads(resolve_tokenizer_path("byte_bpe_50k.json").read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="supported"):
        read_definition(tmp_path / "other.json")
