"""Word shingle sets and a cheap, lossless prefilter for near-duplicate detection."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlake.llm.arrays import (
    iter_text_slices,
    hash_spans,
    hash_windows,
    to_list_array,
    split_batches,
    to_utf8_buffer,
)
from cohortlake.llm.buckets import bucket_count, bucket_hashes
from cohortlake.operators.frames import aggregate

_PACKED_TEXT_BYTES = 8 << 20


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for rows in iter_text_slices(texts):
        data, text_offsets = to_utf8_buffer(pc.ascii_lower(texts[rows]), ending=" ")
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
        )
        word_hashes = hash_spans(data, starts, ends)
        window_hashes = hash_windows(word_hashes, width)
        for start, end in pairwise(np.searchsorted(starts, text_offsets).tolist()):
            if end - start <= width:
                yield hash_windows(word_hashes[start:end], end - start)
            else:
                hashes = np.sort(window_hashes[start : end - width + 1])
                yield np.concatenate(
                    [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]
                )


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.sha256(shingles).digest()[:16]


def _count_shared_hashes(bucket: pa.Table) -> pa.Table:
    hashes, doc_ids = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("hashes", "owners")
    )
    order = np.argsort(hashes)
    equals_next = np.diff(hashes[order]) == 0
    is_shared = np.append(equals_next, False) | np.insert(equals_next, 0, False)
    ids, counts = np.unique(doc_ids[order[is_shared]], return_counts=True)
    return pa.table({"id": ids, "met": counts})


@dataclass(frozen=True)
class Shingler:
    """Shingling transformations for a DataFrame with ``id`` and ``text`` columns.

    A document with ``n`` shingles can reach the similarity threshold only if at most
    ``n - ceil(threshold * n)`` of them are unique to it. Screening checks about twice that many
    shingles, those with the lowest hashes, which is enough to prune most documents.
    """

    width: int
    threshold: Fraction

    @property
    def _highest_screened(self) -> np.uint64:
        sample_fraction = min(max(2 * (1 - self.threshold), Fraction(1, 10)), 1)
        return np.uint64(int(sample_fraction * (2**64 - 1)))

    def describe(self, texts: DataFrame) -> DataFrame:
        """Compute ``n_shingles``, the shingle set's ``digest`` and ``n_screened`` for each row."""
        width = self.width
        max_hash = self._highest_screened

        def compute_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                shingle_sets = list(_iter_shingle_sets(batch["text"], width))
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "n_shingles": [len(hashes) for hashes in shingle_sets],
                        "digest": [_digest(hashes) for hashes in shingle_sets],
                        "n_screened": [
                            hashes.searchsorted(max_hash, "right")
                            for hashes in shingle_sets
                        ],
                    }
                )

        return texts.mapInArrow(
            compute_stats, "id LONG, n_shingles LONG, digest BINARY, n_screened LONG"
        )

    def screen(self, texts: DataFrame, total_screened: int) -> DataFrame:
        """Compute ``met`` per id: an upper bound on its screened shingles shared with other rows.

        Shingles are shuffled as per-bucket arrays of 32-bit hashes, costing a few bytes each. Hash
        collisions can only increase a count. Ids with a count of zero are omitted.
        """
        width = self.width
        max_hash = self._highest_screened
        num_buckets = bucket_count(total_screened)

        def bucket_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _PACKED_TEXT_BYTES):
                screened_sets = [
                    hashes[hashes <= max_hash]
                    for hashes in _iter_shingle_sets(batch["text"], width)
                ]
                doc_ids = np.repeat(
                    batch["id"].to_numpy(), [len(hashes) for hashes in screened_sets]
                )
                yield bucket_hashes(
                    np.concatenate(screened_sets), doc_ids, num_buckets, np.int32
                )

        bucketed = texts.mapInArrow(
            bucket_shingles, "bucket LONG, hashes ARRAY<INT>, owners ARRAY<LONG>"
        )
        counts = bucketed.groupBy("bucket").applyInArrow(
            _count_shared_hashes, "id LONG, met LONG"
        )
        return aggregate(counts, ["id"], met="sum(met)")

    def sets(self, texts: DataFrame) -> DataFrame:
        """Return ``id`` and ``shingles`` for rows whose shingle set matches their ``digest``."""
        width = self.width

        def build_shingle_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                shingle_sets = list(_iter_shingle_sets(batch["text"], width))
                shingles = to_list_array(
                    np.concatenate(shingle_sets).view(np.int64),
                    [len(hashes) for hashes in shingle_sets],
                )
                digest_matches = pc.equal(
                    batch["digest"], pa.array(map(_digest, shingle_sets))
                )
                yield pa.record_batch({"id": batch["id"], "shingles": shingles}).filter(
                    digest_matches
                )

        return texts.mapInArrow(build_shingle_sets, "id LONG, shingles ARRAY<LONG>")
