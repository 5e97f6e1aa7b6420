"""Shuffle large numbers of tiny records, such as one per shingle, as a few compressed rows.

As a Spark row, a hash with a document id costs about 30 bytes and a microsecond. Instead, each task groups its
records by target partition and serializes each group into one row, a packet, at about 6 bytes per record.
Spark shuffles the packets by ``part``, the logical partition id, and one function call processes each partition.

With very many partitions, a task has only a few records for each. These are serialized without compression or a
Python loop, so packets never cost much more than plain rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import to_binary_array, mix64, sizes_to_offsets, runs
from lendscope.llm.blocks import TextBlock
from lendscope.session import shuffle_partitions

PACKET_SCHEMA = (
    "kind string, part long, sender long, size long, compressed boolean, data binary"
)

# Input text per logical partition. This is about a million words and takes roughly 100 MB to process.
PART_BYTES = 8 * 1024**2

_MIN_RECORDS_TO_COMPRESS = 32


class RecordLayout:
    """The schema of one record kind: its name and the NumPy dtype of each field.

    ``int64`` fields are delta-encoded, which suits slowly increasing ids and positions. Numeric fields are
    compressed one byte plane at a time, so unused high bytes cost nothing. Byte strings are not split.
    """

    def __init__(self, kind: str, **fields: DTypeLike) -> None:
        self.kind = kind
        self._record = np.dtype(list(fields.items()))
        self._types = [np.dtype(dtype) for dtype in fields.values()]

    def scatter(
        self, partition_ids: np.ndarray, *columns: np.ndarray, sender: int = 0
    ) -> pa.RecordBatch:
        """Serialize records into one packet per target partition, preserving their order within each."""
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
            kind="stable",
        )
        partition_ids = partition_ids[order]
        starts, sizes = runs(partition_ids)
        sorted_columns = (
            np.asarray(values, dtype)[order]
            for values, dtype in zip(columns, self._types, strict=True)
        )
        compressed = len(partition_ids) >= _MIN_RECORDS_TO_COMPRESS * len(sizes)
        if compressed:
            data = self._compress(sorted_columns, starts, sizes)
        else:
            records = np.rec.fromarrays(list(sorted_columns), self._record)
            data = to_binary_array(
                np.asarray(records).view(np.uint8),
                sizes_to_offsets(sizes) * self._record.itemsize,
            )
        return _build_packets(
            self.kind, partition_ids[starts], sender, sizes, compressed, data
        )

    def send(self, partition_id: int, *columns: np.ndarray) -> pa.RecordBatch:
        """Serialize all records for a single target partition."""
        return self.scatter(np.full(len(columns[0]), partition_id), *columns)

    def read(self, packets: pa.Table) -> list[np.ndarray]:
        """Deserialize all records of this kind into columns, in ascending sender order."""
        matching = self._own(packets)
        decompressed = self._decompress(matching.filter(matching["compressed"]))
        uncompressed = matching.filter(pc.invert(matching["compressed"]))
        if not len(uncompressed):
            return decompressed
        is_compressed = np.repeat(
            matching["compressed"].to_numpy(), matching["size"].to_numpy()
        )
        records = np.empty(len(is_compressed), self._record)
        records[is_compressed] = np.rec.fromarrays(decompressed, self._record)
        records[~is_compressed] = TextBlock.of(
            uncompressed["data"].combine_chunks()
        ).data.view(self._record)
        return [records[name].copy() for name in self._record.names]

    def senders(self, packets: pa.Table) -> np.ndarray:
        """Return the sender of each record, in the same order as ``read``."""
        matching = self._own(packets)
        return np.repeat(matching["sender"].to_numpy(), matching["size"].to_numpy())

    def _own(self, packets: pa.Table) -> pa.Table:
        return packets.filter(pc.equal(packets["kind"], self.kind)).sort_by("sender")

    def _compress(
        self, columns: Iterable[np.ndarray], starts: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        planes = [
            plane for values in columns for plane in _encode_byte_planes(values, starts)
        ]
        compressor = zstandard.ZstdCompressor(level=1)
        data = []
        for start, size in zip(starts.tolist(), sizes.tolist()):
            stream = compressor.compressobj(size * self._record.itemsize)
            chunks = []
            for plane in planes:
                chunks += stream.compress(plane[start : start + size]), stream.flush(
                    zstandard.COMPRESSOBJ_FLUSH_BLOCK
                )
            data.append(b"".join([*chunks, stream.flush()]))
        return pa.array(data, pa.binary())

    def _decompress(self, packets: pa.Table) -> list[np.ndarray]:
        sizes = packets["size"].to_numpy()
        offsets = sizes_to_offsets(sizes)
        field_planes = [
            _allocate_byte_planes(dtype, offsets[-1]) for dtype in self._types
        ]
        decompressor = zstandard.ZstdDecompressor()
        for start, size, data in zip(offsets.tolist(), sizes.tolist(), packets["data"]):
            raw = decompressor.decompress(data.as_buffer())
            byte_offset = 0
            for planes in field_planes:
                target = planes[:, start : start + size]
                target[:] = np.frombuffer(
                    raw, planes.dtype, target.size, byte_offset
                ).reshape(target.shape)
                byte_offset += target.nbytes
        return [
            _decode_byte_planes(planes, dtype, sizes)
            for planes, dtype in zip(field_planes, self._types)
        ]


def counter_packet(kind: str, amount: int) -> pa.RecordBatch:
    """Build a packet with no records that adds ``amount`` to the ``totals`` for its kind."""
    return _build_packets(kind, [0], 0, [amount], False, pa.array([b""]))


def totals(packets: DataFrame, *kinds: str) -> list[int]:
    """Return the record count, or the sum of the counters, for each kind in the stored packets."""
    [sums] = packets.agg(
        *(F.sum(F.when(F.col("kind") == kind, F.col("size"))) for kind in kinds)
    ).collect()
    return [total or 0 for total in sums]


def only(packets: DataFrame, *layouts: RecordLayout) -> DataFrame:
    """Filter packets to the record kinds of the given layouts."""
    return packets.filter(F.col("kind").isin([layout.kind for layout in layouts]))


def shuffle_and_apply(
    packets: DataFrame,
    func: Callable[[int, pa.Table], Iterable[pa.RecordBatch]],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Shuffle packets by logical partition and call ``func(partition_id, partition_packets)`` on each partition."""
    return shuffle_and_apply_batches(
        packets,
        lambda partition_id, batches: func(partition_id, pa.concat_tables(batches)),
        schema,
    )


def shuffle_and_apply_batches(
    packets: DataFrame,
    func: Callable[[int, Iterator[pa.Table]], Iterable[pa.RecordBatch]],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Like ``shuffle_and_apply``, but stream batches to ``func`` instead of holding a whole partition in memory."""

    def apply_to_partition(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from func(
            key[0].as_py(), (pa.Table.from_batches([batch]) for batch in batches)
        )

    # Assign logical partitions to tasks round-robin. Hash partitioning would give some tasks several and others none.
    keyed_df = packets.withColumn("part", F.col("part").cast("int"))
    repartitioned_df = keyed_df.repartitionById(
        shuffle_partitions(packets.sparkSession), "part"
    )
    return repartitioned_df.groupBy("part").applyInArrow(apply_to_partition, schema)


def partition_for_hash(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    """Map each hash to a partition id by its high bits, so sorted hashes give sorted partition ids."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_partitions) >> np.uint64(32)).view(
        np.int64
    )


def partition_for_document(doc_ids: np.ndarray, n_partitions: int) -> np.ndarray:
    """Hash each document id to a partition id."""
    return partition_for_hash(mix64(doc_ids), n_partitions)


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to 40 bits. Expect about one collision in a partition of a million keys."""
    return mix64(hashes) >> np.uint64(24)


def _build_packets(
    kind: str,
    partition_ids: Sequence[int],
    sender: int,
    sizes: Sequence[int],
    compressed: bool,
    data: pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "kind": pa.repeat(kind, len(data)),
            "part": pa.array(partition_ids, pa.int64()),
            "sender": pa.repeat(sender, len(data)),
            "size": pa.array(sizes, pa.int64()),
            "compressed": pa.repeat(compressed, len(data)),
            "data": data.cast(pa.binary()),
        }
    )


def _encode_byte_planes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    if values.dtype.kind == "S":
        return values[np.newaxis]
    if values.dtype == np.int64:
        deltas = np.diff(values, prepend=0)
        deltas[starts] = values[starts]
        values = (deltas << 1) ^ (deltas >> 63)
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)


def _allocate_byte_planes(dtype: np.dtype, n_records: int) -> np.ndarray:
    return (
        np.empty((1, n_records), dtype)
        if dtype.kind == "S"
        else np.empty((dtype.itemsize, n_records), np.uint8)
    )


def _decode_byte_planes(
    planes: np.ndarray, dtype: np.dtype, sizes: np.ndarray
) -> np.ndarray:
    values = np.stack(list(planes), axis=1).view(dtype).ravel()
    if dtype != np.int64:
        return values
    prefix_sums = sizes_to_offsets(
        (values.view(np.uint64) >> np.uint64(1)).view(np.int64) ^ -(values & 1)
    )
    return prefix_sums[1:] - np.repeat(prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes)
