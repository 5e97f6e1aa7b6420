"""Tests for each pipeline stage and the predefined queries. The injected documents are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from lendscope.llm import queries
from lendscope.llm.runtime import store
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    assert_columns_preserved,
    make_labelled_texts,
    make_prose,
)
from tests.support import collect_records, write_parquet

EXTRA_COLUMNS = (
    *CONFLICTING_COLUMN_NAMES,
    "score",
    "n_lines",
    "n_dropped",
    "removed_spans",
    "kept_bytes",
)
DOCUMENTS = pa.schema(
    {
        "text": pa.string(),
        "doc_id": pa.int64(),
        "n_chars": pa.int64(),
        **dict.fromkeys(EXTRA_COLUMNS, pa.string()),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
QUERIES = (
    queries.token_counts,
    queries.quality_scores,
    queries.near_duplicate_classes,
    queries.byte_bpe_round_trip,
    queries.line_dedup,
    queries.suffix_dedup,
    queries.quality_rule_verdicts,
    queries.packing_layout,
    queries.language_model_scores,
    corpus_pipeline.run,
)


def write_corpus_tables(
    data_dir: Path, rows: list[tuple[int | None, str | None, int | None]]
) -> str:
    extra_values = dict.fromkeys(EXTRA_COLUMNS, "mine")
    docs = [{"doc_id": row[0], "text": row[1], **extra_values} for row in rows]
    write_parquet(data_dir / "documents.parquet", docs, DOCUMENTS)
    write_parquet(
        data_dir / "labels.parquet",
        [{"doc_id": row[0], "quality": row[2]} for row in rows],
        LABELS,
    )
    return str(data_dir)


def test_each_stage_removes_injected_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    rng, rows = random.Random(8), make_labelled_texts(150, seed=9)
    clean_texts = {doc_id: text for doc_id, text, label in rows if label}
    long_text = make_prose(rng, 60)
    passage = make_prose(rng, 8)
    unique_texts = {doc_id: make_prose(rng, 15) for doc_id in range(200, 212)}
    injected_texts = {
        doc_id: f"{text}\nAll rights reserved." for doc_id, text in unique_texts.items()
    }
    injected_texts |= {300: long_text, 301: long_text, 302: f"{long_text} Su da."}
    injected_texts |= {
        400: f"{make_prose(rng)}[{passage}]",
        401: f"({passage}){make_prose(rng)}",
    }
    rows += [
        (doc_id, text, None)
        for doc_id, text in [
            *injected_texts.items(),
            (300, long_text),
            (None, make_prose(rng)),
        ]
    ]
    data_dir = write_corpus_tables(tmp_path, [*rows, (500, None, 0), (501, "", 0)])

    docs, texts_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir))
        texts_by_stage[name] = {
            row["doc_id"]: row["text"] for row in collect_records(docs)
        }
        assert (
            docs.columns == DOCUMENTS.names
            and clean_texts.items() <= texts_by_stage[name].items()
        )

    assert texts_by_stage["quality_classifier"].keys() == {
        *clean_texts,
        *injected_texts,
        None,
    }
    assert texts_by_stage["line_dedup"] == clean_texts | injected_texts | unique_texts
    assert texts_by_stage["line_dedup"].keys() - texts_by_stage[
        "near_dedup"
    ].keys() == {301, 302}
    assert texts_by_stage["suffix_dedup"] == texts_by_stage["near_dedup"] | {
        401: injected_texts[401].replace(passage, "")
    }
    assert all(row["n_chars"] == len(row["text"]) for row in collect_records(docs))
    assert_columns_preserved(collect_records(docs))
    _, pack = corpus_pipeline.STAGES[-1]
    assert {
        row.doc_id for row in pack(spark, docs, data_dir).collect()
    } == texts_by_stage["suffix_dedup"].keys()


def test_queries_return_expected_documents_and_handle_empty_input(
    spark, data_root, tmp_path
):
    sample_dir = str(data_root / "sf0.001")
    empty_dir = write_corpus_tables(tmp_path, [])
    doc_ids = set(
        pq.read_table(f"{sample_dir}/documents.parquet")["doc_id"].to_pylist()
    )

    def run_query(query: Callable, data_dir: str) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures_by_query = {
            query: [
                pool.submit(run_query, query, data_dir)
                for data_dir in (sample_dir, empty_dir)
            ]
            for query in reversed(QUERIES)
        }
    for query, futures in futures_by_query.items():
        sample_result, empty_result = (future.result() for future in futures)
        assert (empty_result.num_rows, empty_result.column_names) == (
            0,
            sample_result.column_names,
        )
        result_ids = set(sample_result["doc_id"].to_pylist())
        if query is corpus_pipeline.run:
            assert result_ids < doc_ids and len(result_ids) > 0.7 * len(doc_ids)
        else:
            assert result_ids == doc_ids
