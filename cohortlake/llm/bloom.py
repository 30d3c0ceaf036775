"""Detect candidate duplicate hashes in a DataFrame using a pair of Bloom filters."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlake.llm.arrays import mix64
from cohortlake.llm.buckets import bucket_count, bucket_hashes

# With three probes, this gives a false positive rate of about 1 in 60 unique hashes.
_BITS_PER_HASH = 10
_PROBES = 3
_SEGMENT_BYTES = 1 << 16


def _set_bits(bits: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(bits, positions >> 3, (1 << (positions & 7)).astype(np.uint8))


def _is_set(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bits[positions >> 3] >> (positions & 7)) & 1 == 1


@dataclass(frozen=True)
class BloomShape:
    """The size in bytes of each of the two Bloom filters."""

    size: int

    @classmethod
    def fitting(cls, num_hashes: int) -> "BloomShape":
        """Return a shape sized for ``num_hashes`` hashes."""
        return cls(max(1, ceil(num_hashes * _BITS_PER_HASH / 8)))

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        probe_offsets = np.arange(_PROBES, dtype=np.uint64)[:, None] * mix64(hashes)
        return ((hashes + probe_offsets) % np.uint64(8 * self.size)).view(np.int64)

    def add(
        self, seen_once: np.ndarray, seen_twice: np.ndarray, hashes: np.ndarray
    ) -> None:
        """Set the hashes' bits in ``seen_once``, and any bits hit more than once in ``seen_twice``."""
        positions, counts = np.unique(self._places(hashes), return_counts=True)
        _set_bits(seen_twice, positions[(counts > 1) | _is_set(seen_once, positions)])
        _set_bits(seen_once, positions)

    def holds(self, bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes whose bits are all set in the filter."""
        return _is_set(bits, self._places(hashes)).all(axis=0)


def build_duplicate_filter(df: DataFrame, shape: BloomShape) -> np.ndarray:
    """Build a Bloom filter containing every duplicate hash in the array column ``hashes``.

    Each core builds a pair of filters from its partition. The pairs are merged segment by segment
    on the executors, where a bit set in two seen-once filters is marked as seen twice. Only the
    merged seen-twice filter, of ``shape.size`` bytes, is collected to the driver.
    """

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filters = np.zeros((2, shape.size), np.uint8)
        for batch in batches:
            shape.add(*filters, batch["hashes"].flatten().to_numpy().view(np.uint64))
        for start in range(0, shape.size, _SEGMENT_BYTES):
            segment = filters[:, start : start + _SEGMENT_BYTES]
            if segment.any():
                yield pa.record_batch({"start": [start], "bits": [segment.tobytes()]})

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = defaultdict(lambda: (0, 0))
        for batch in batches:
            for start, bits in zip(batch["start"].to_pylist(), batch["bits"]):
                seen_once, seen_twice = merged[start]
                new_once, new_twice = np.frombuffer(bits.as_buffer(), np.uint8).reshape(
                    2, -1
                )
                merged[start] = seen_once | new_once, seen_twice | new_twice | (
                    seen_once & new_once
                )
        for start, (_, seen_twice) in merged.items():
            yield pa.record_batch({"start": [start], "bits": [seen_twice.tobytes()]})

    schema = "start LONG, bits BINARY"
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    partial_df = (
        df.select("hashes")
        .coalesce(num_cores)
        .mapInArrow(build_partial_filters, schema)
    )
    seen_twice = np.zeros(shape.size, np.uint8)
    for segment in (
        partial_df.repartition("start")
        .mapInArrow(merge_segments, schema)
        .toArrow()
        .to_pylist()
    ):
        start = segment["start"]
        seen_twice[start : start + _SEGMENT_BYTES] = np.frombuffer(
            segment["bits"], np.uint8
        )
    return seen_twice


def find_duplicate_candidates_by_bucket(df: DataFrame, num_hashes: int) -> DataFrame:
    """Return the ``owner`` and ``hash`` of each candidate duplicate. Scales to any ``num_hashes``.

    ``df`` must have the array columns ``hashes`` and ``owners``. The hashes are shuffled into
    buckets, and each bucket builds its own pair of filters, which stays local to its task.
    """
    num_buckets = bucket_count(num_hashes)

    def flatten_hashes(
        batch: pa.Table | pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes, owners = (
            pc.list_flatten(batch[name]).to_numpy() for name in ("hashes", "owners")
        )
        return hashes.view(np.uint64), owners

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            bucket_hashes(*flatten_hashes(batch), num_buckets, np.int64)
            for batch in batches
        )

    def find_candidates(bucket: pa.Table) -> pa.Table:
        hashes, owners = flatten_hashes(bucket)
        shape = BloomShape.fitting(len(hashes))
        seen_once, seen_twice = np.zeros((2, shape.size), np.uint8)
        shape.add(seen_once, seen_twice, hashes)
        occurrences = pa.table({"owner": owners, "hash": hashes.view(np.int64)})
        return occurrences.filter(shape.holds(seen_twice, hashes))

    bucketed_df = df.mapInArrow(
        assign_buckets, "bucket LONG, hashes ARRAY<LONG>, owners ARRAY<LONG>"
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        find_candidates, "owner LONG, hash LONG"
    )
