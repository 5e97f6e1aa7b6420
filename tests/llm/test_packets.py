from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from lendscope.llm.blocks import TextBlock, iter_block_slices
from lendscope.llm.packets import (
    RecordLayout,
    shuffle_and_apply,
    partition_for_hash,
    truncate_hashes,
)
from lendscope.llm.runtime import Workspace, prepare_workers, store
from lendscope.sources.paths import glob_paths
from tests.llm.support import make_edge_case_texts
from tests.support import get_physical_plan


def test_scatter_preserves_values_and_order_with_and_without_compression():
    rng = np.random.default_rng(0)
    layout = RecordLayout(
        "all", a=np.int64, b=np.uint64, c=np.float32, d=np.bool_, e="S3"
    )
    boundary_values = [np.iinfo(np.int64).min, -1, 0, 5, np.iinfo(np.int64).max]
    columns = [
        rng.choice(boundary_values, 500),
        rng.integers(2**64, size=500, dtype=np.uint64),
        rng.random(500, np.float32),
    ]
    columns += [rng.random(500) < 0.5, rng.choice([b"", b"a\0b", b"\xff"], 500)]
    partition_ids = rng.choice([0, 3, 70_000], 500)
    batches = [
        layout.scatter(
            partition_ids[rows], *(c[rows] for c in columns), sender=rows.start
        )
        for rows in np.s_[250:, 0:230, 230:250]
    ]
    assert [batch["compressed"].true_count for batch in batches] == [3, 3, 0]
    packets = pa.Table.from_batches(
        [*batches, RecordLayout("other", a=np.int64).send(3, np.arange(9))]
    )
    for partition_id in (0, 1, 3, 70_000):
        received = layout.read(
            packets.filter(packets["part"].to_numpy() == partition_id)
        )
        assert [column.tolist() for column in received] == [
            column[partition_ids == partition_id].tolist() for column in columns
        ]


def test_partitions_are_distributed_evenly_in_a_single_shuffle(spark):
    def get_task_partition_id(partition_id: int, _: pa.Table) -> list[pa.RecordBatch]:
        return [pa.record_batch({"task": [TaskContext.get().partitionId()]})]

    prepare_workers(spark)
    tasks_df = shuffle_and_apply(
        spark.range(16).toDF("part"), get_task_partition_id, "task long"
    )
    assert get_physical_plan(tasks_df).count("Exchange") == 1
    assert sorted(task for (task,) in tasks_df.collect()) == sorted([*range(8)] * 2)


def test_hash_and_doc_id_serialize_to_under_six_bytes_per_record():
    hashes = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    layout = RecordLayout("keys", key=np.uint64, doc_id=np.int64)
    doc_ids = 10**12 + np.arange(200_000) // 500
    assert layout.scatter(
        partition_for_hash(hashes, 20), truncate_hashes(hashes), doc_ids
    ).nbytes < 6 * len(hashes)


def test_word_hashes_match_iff_words_match_ignoring_ascii_case():
    texts = [
        *make_edge_case_texts(3000),
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "A" * 17,
        "a" * 17,
        None,
    ]
    hashes, counts = TextBlock.of(pa.array(["sliced away", *texts])[1:]).word_hashes()
    words_per_text = [(text or "").encode().lower().split() for text in texts]
    words = [word for text_words in words_per_text for word in text_words]
    assert counts.tolist() == list(map(len, words_per_text))
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_blocks_respect_size_limit_except_for_oversized_text(monkeypatch):
    monkeypatch.setattr("lendscope.llm.blocks.BLOCK_BYTES", 10)
    texts = pa.array(["12345", None, "12345", "x" * 99, "", "1"])
    assert list(iter_block_slices(texts)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_workspace_cleans_up_only_its_own_tables_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Workspace(spark) as workspace:
        temp_df = workspace.store(spark.range(5))
        retained_df = store(temp_df)
        temp_files = temp_df.inputFiles()
        raise ZeroDivisionError
    assert temp_files and not any(glob_paths(spark, file) for file in temp_files)
    assert retained_df.count() == 5
