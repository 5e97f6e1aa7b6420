"""Detect near-duplicate documents with weighted MinHash and locality-sensitive hashing (LSH).

1. Convert documents to TF-IDF vectors over word shingles. If the fraction of a document's weight shared with the
   rest of the corpus is below the threshold, it cannot match anything and is pruned. This covers most documents.
2. Deduplicate identical vectors, then compute LSH band keys for each remaining one by consistent weighted sampling.
3. Group the documents in each LSH bucket under its most representative member, the pivot. Large groups are
   partitioned into cells of bounded size, with the pivot replicated to every cell.
4. Within each cell, compare every document with the pivot by exact weighted Jaccard similarity, which resolves most.
   Only unmatched documents are compared with the rest of the cell, and then with the group's other cells.
   This preserves connectivity within a bucket while emitting only edges that merge components, not all pairs.
   The cost is proportional to a group's size times its number of unmatched documents.
5. Compute the clusters as the connected components of those edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import mix64, sizes_to_offsets, runs
from lendscope.llm.components import connected_components
from lendscope.llm.corpus import Corpus, join_on_doc_id
from lendscope.llm.packets import PART_BYTES, shuffle_and_apply
from lendscope.llm.runtime import Workspace, prepare_workers
from lendscope.llm.shingles import ShingleVectors, tf_idf_vectors
from lendscope.llm.weighted_minhash import band_keys, weighted_samples
from lendscope.operators.joins import fixed_width_bytes, lookup_join

_CELLS_PER_PART = 8
# Documents per task for stages that process only ids and band keys.
_IDS_PER_TASK = 100_000
_LABELS_SCHEMA = "pivot long, n_cells long, doc_id long, size int, label long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity.
        shingle_words: Number of words per shingle.
        idf_floor: Weight of a shingle that occurs in every document. A shingle unique to one document has weight 1.
        n_bands: Number of LSH bands. The defaults miss 4 in 10,000 pairs with similarity 0.8.
        band_samples: Samples per band. Two documents must agree on a whole band to become a candidate pair.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    n_bands: int = 20
    band_samples: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.idf_floor <= 1):
            raise ValueError(
                "threshold must be above 0, idf_floor at least 0, and both at most 1"
            )
        if min(self.shingle_words, self.n_bands, self.band_samples) < 1:
            raise ValueError(
                "shingle_words, n_bands and band_samples must be at least 1"
            )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return (doc_id, class_id) for every document, where class_id is the smallest id in its near-duplicate cluster.

    Clustering is transitive. Texts with the same words always share a cluster, so all null and empty texts form one.
    A text shorter than a shingle only matches texts with the same words. Rows with a null id are dropped, and
    duplicate ids count once. ``part_bytes`` sets the input text size per partition and does not affect the result.
    """
    corpus = Corpus.of(docs)
    clusters = join_on_doc_id(
        corpus.texts.select("doc_id"), _find_duplicates(corpus, similarity, part_bytes)
    )
    return clusters.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns. See ``cluster_near_duplicates``."""
    corpus = Corpus.of(docs)
    return join_on_doc_id(
        corpus.docs, _find_duplicates(corpus, similarity, part_bytes), "left_anti"
    )


def _find_duplicates(
    corpus: Corpus, similarity: SimilarityConfig, part_bytes: int
) -> DataFrame:
    prepare_workers(corpus.docs.sparkSession)
    with Workspace(corpus.docs.sparkSession) as workspace:
        search = _DuplicateSearch(corpus, similarity, part_bytes, workspace)
        unique_docs, exact_edges = search.originals_and_copies()
        return connected_components(
            exact_edges.unionByName(search.verified_links(unique_docs)),
            search.n_id_tasks,
        )


@dataclass(frozen=True)
class _DuplicateSearch:
    """Stages of the near-duplicate search. Each scales its task count, and so its output file count, to its data."""

    corpus: Corpus
    similarity: SimilarityConfig
    part_bytes: int
    workspace: Workspace

    @property
    def n_id_tasks(self) -> int:
        return self.corpus.n_documents // _IDS_PER_TASK + 1

    @property
    def cell_bytes(self) -> float:
        return self.part_bytes / _CELLS_PER_PART

    def originals_and_copies(self) -> tuple[DataFrame, DataFrame]:
        """Return the first document per distinct vector with its ``bands``, and (doc_id, label) edges to those documents."""
        config = self.similarity

        @F.arrow_udf("array<long>")
        def compute_bands(
            doc_ids: pa.Array, vectors: pa.Array, private_weights: pa.Array
        ) -> pa.Array:
            return _compute_lsh_keys(config, doc_ids, vectors, private_weights)

        vectors = tf_idf_vectors(
            self.corpus,
            config.shingle_words,
            config.idf_floor,
            config.threshold,
            self.part_bytes,
        )
        dedup_key = F.when(
            F.col("private_weight") == 0, F.sha2("vector", 256)
        ).otherwise(F.col("doc_id").cast("string"))
        keyed_vectors = self.workspace.store(vectors.withColumn("content", dedup_key))
        unique_docs = self.workspace.store(
            keyed_vectors.groupBy("content")
            .agg(F.min(F.struct(*vectors.columns)).alias("row"))
            .select("content", "row.*")
            .coalesce(self.corpus.n_parts(self.part_bytes))
            .withColumn("bands", compute_bands("doc_id", "vector", "private_weight"))
        )
        labels = unique_docs.select("content", F.col("doc_id").alias("label"))
        exact_edges = lookup_join(
            keyed_vectors.select("doc_id", "content"), labels, ["content"]
        )
        return unique_docs.drop("content"), exact_edges.drop("content")

    def verified_links(self, unique_docs: DataFrame) -> DataFrame:
        """Return enough (doc_id, label) edges to connect all similar documents that share an LSH bucket."""
        pivot = F.col("pivot")
        n_cells = F.col("n_cells")
        n_shards = F.col("n_parties")
        assigned_cell = F.pmod(F.xxhash64("doc_id"), n_cells)
        all_cells = F.sequence(F.lit(0), n_cells - 1)

        members = self._groups(unique_docs)
        group_sizes = members.groupBy(pivot).agg(
            self._n_cells().alias("n_cells"), F.sum("size").alias("load")
        )
        target_cells = F.when(F.col("doc_id") == pivot, all_cells).otherwise(
            F.array(assigned_cell)
        )
        labels = self._in_cells(
            unique_docs,
            members,
            group_sizes,
            target_cells,
            F.lit(False),
            _Cell.link_members,
        )
        if labels is None:
            return members.select("doc_id", pivot.alias("label"))

        # In multi-cell groups, split the unmatched documents into shards of bounded size and replicate each cell per shard.
        multi_cell_members = labels.filter((n_cells > 1) & (F.col("doc_id") != pivot))
        is_unmatched = F.col("label") != pivot
        shard_id = F.pmod(F.xxhash64(pivot, "doc_id"), n_shards)
        shuffle_bytes = F.max(n_cells) * (
            F.sum("size") + self._n_cells() * self.cell_bytes
        )
        group_sizes = (
            multi_cell_members.filter(is_unmatched)
            .groupBy(pivot)
            .agg(self._n_cells().alias("n_parties"), shuffle_bytes.alias("load"))
        )
        replica_cells = F.sequence(
            assigned_cell * n_shards, (assigned_cell + 1) * n_shards - 1
        )
        probe_cells = F.transform(
            F.array_remove(all_cells, assigned_cell),
            lambda cell: cell * n_shards + shard_id,
        )
        target_cells = F.when(
            is_unmatched, F.concat(replica_cells, probe_cells)
        ).otherwise(replica_cells)
        cross_cell_labels = self._in_cells(
            unique_docs,
            multi_cell_members,
            group_sizes,
            target_cells,
            F.expr("cell div n_parties") != assigned_cell,
            _Cell.link_guests,
        )
        return (
            labels
            if cross_cell_labels is None
            else labels.unionByName(cross_cell_labels)
        ).select("doc_id", "label")

    def _in_cells(
        self,
        unique_docs: DataFrame,
        members: DataFrame,
        group_sizes: DataFrame,
        target_cells: Column,
        is_probe: Column,
        action: Callable[[_Cell], None],
    ) -> DataFrame | None:
        """Shuffle members to their target cells, apply ``action`` to each cell and return the updated labels.

        Only groups in ``group_sizes`` are processed. Return None if there are none.
        """
        [(n_groups, shuffle_bytes)] = group_sizes.agg(
            F.count("*"), F.sum("load")
        ).collect()
        if not n_groups:
            return None
        members_with_sizes = lookup_join(
            members,
            group_sizes,
            ["pivot"],
            "inner",
            lookup_bytes=fixed_width_bytes(n_groups, 3),
        )
        cell_rows = (
            unique_docs.drop("bands")
            .join(members_with_sizes.hint("shuffle_hash"), "doc_id")
            .withColumn("cell", F.explode(target_cells))
            .withColumn("guest", is_probe)
            .withColumn(
                "part",
                F.pmod(
                    F.xxhash64("pivot", "cell"),
                    math.ceil(shuffle_bytes / self.cell_bytes),
                ),
            )
        )
        return self.workspace.store(
            shuffle_and_apply(
                cell_rows,
                partial(_map_cells, action, self.similarity.threshold),
                _LABELS_SCHEMA,
            )
        )

    def _n_cells(self) -> Column:
        """Return an aggregate expression for the number of cells needed to hold the vectors."""
        return F.ceil(F.sum("size") / self.cell_bytes)

    def _groups(self, unique_docs: DataFrame) -> DataFrame:
        """Merge LSH buckets by pivot and return distinct (pivot, doc_id, size, label) rows, with vector size in bytes."""
        size = F.octet_length("vector")
        rarity = (F.col("shared_weight") + F.col("private_weight")) / size
        doc_bands = unique_docs.select(
            "doc_id", size.alias("size"), rarity.alias("rarity"), "bands"
        )
        doc_bands = doc_bands.withColumn("band", F.explode("bands")).drop("bands")
        pivot_id = F.min(F.struct("rarity", "doc_id"))["doc_id"]
        pivots = (
            doc_bands.groupBy("band")
            .agg(pivot_id.alias("pivot"), F.count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        members = lookup_join(
            doc_bands,
            self.workspace.store(pivots.coalesce(self.n_id_tasks)),
            ["band"],
            "inner",
        )
        members = (
            members.select("pivot", "doc_id", "size")
            .distinct()
            .coalesce(self.n_id_tasks)
        )
        return self.workspace.store(members).withColumn("label", F.col("doc_id"))


def _compute_lsh_keys(
    similarity: SimilarityConfig,
    doc_ids: pa.Array,
    vectors: pa.Array,
    private_weights: pa.Array,
) -> pa.Array:
    """Compute each document's LSH band keys. Shingles unique to it are treated as one element, preserving similarities."""
    shared = ShingleVectors.of(vectors)
    private = private_weights.to_numpy()
    insert_idx = shared.offsets[:-1][private > 0]
    keys = np.insert(shared.keys, insert_idx, mix64(doc_ids.to_numpy()[private > 0]))
    weights = np.insert(shared.weights, insert_idx, private[private > 0])
    offsets = shared.offsets + sizes_to_offsets(private > 0)
    samples = weighted_samples(
        keys, weights, offsets, similarity.n_bands * similarity.band_samples
    )
    return pa.array(
        list(band_keys(samples, similarity.n_bands).view(np.int64)),
        pa.list_(pa.int64()),
    )


class _Cell:
    """A subset of one group's documents. Documents known to be connected share a component label."""

    def __init__(self, rows: pa.RecordBatch, threshold: float) -> None:
        self._threshold = threshold
        self._vectors = ShingleVectors.of(rows["vector"])
        self._shared = rows["shared_weight"].to_numpy()
        self._total = self._shared + rows["private_weight"].to_numpy()
        self._guest = rows["guest"].to_numpy(zero_copy_only=False)
        self._pivot = rows["pivot"][0].as_py()
        self.labels = rows["label"].to_numpy().copy()

    def link_members(self) -> None:
        """Label the cell's connected components. The pivot's component is labelled with the pivot's id."""
        is_pending = self.labels != self._pivot
        self._link(is_pending.argmin(), is_pending)
        for unmatched_row in np.flatnonzero(self.labels != self._pivot):
            is_pending[unmatched_row] = False
            self._link(unmatched_row, is_pending)

    def link_guests(self) -> None:
        """Link probe rows (unmatched documents from other cells) to similar documents assigned to this cell."""
        for probe_row in np.flatnonzero(self._guest):
            self._link(probe_row, ~self._guest)

    def _link(self, row: int, candidate_mask: np.ndarray) -> None:
        candidates = np.flatnonzero(candidate_mask & (self.labels != self.labels[row]))
        candidates = candidates[
            self._similar(
                row, candidates, np.minimum(self._shared[row], self._shared[candidates])
            )
        ]
        if len(candidates):
            matches = candidates[
                self._similar(row, candidates, self._vectors.overlaps(row, candidates))
            ]
            labels_to_merge = np.append(self.labels[matches], self.labels[row])
            self.labels[np.isin(self.labels, labels_to_merge)] = (
                self._pivot if self._pivot in labels_to_merge else labels_to_merge.min()
            )

    def _similar(
        self, row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps / (self._total[row] + self._total[candidates] - overlaps)
            >= self._threshold
        )


def _map_cells(
    action: Callable[[_Cell], None], threshold: float, _: int, part: pa.Table
) -> Iterator[pa.RecordBatch]:
    [rows] = (
        part.sort_by([("pivot", "ascending"), ("cell", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    labels = []
    for start, length in zip(*runs(rows["pivot"].to_numpy(), rows["cell"].to_numpy())):
        cell = _Cell(rows.slice(start, length), threshold)
        action(cell)
        labels.append(cell.labels)
    yield rows.select(["pivot", "n_cells", "doc_id", "size"]).append_column(
        "label", pa.array(np.concatenate(labels))
    )
