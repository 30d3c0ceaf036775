"""Partition large numbers of hashes into bounded-size buckets to co-locate duplicates in a cheap shuffle."""

from math import ceil

import numpy as np
import pyarrow as pa

from cohortlake.llm.arrays import to_list_array, mix64

_MIN_BUCKETS = 256
_HASHES_PER_BUCKET = 1_000_000


def bucket_count(num_hashes: int) -> int:
    """Return the number of buckets needed for ``num_hashes`` hashes."""
    return max(_MIN_BUCKETS, ceil(num_hashes / _HASHES_PER_BUCKET))


def bucket_hashes(
    hashes: np.ndarray, owners: np.ndarray, num_buckets: int, hash_dtype: type
) -> pa.RecordBatch:
    """Return one row per ``bucket``, with arrays of ``hashes`` (cast to ``hash_dtype``) and ``owners``.

    Every occurrence of a duplicate hash shares a bucket with at least one other. If a hash is
    frequent in this batch, two copies go to its usual bucket. The rest still match each other, so
    they go together to a salted bucket that varies between calls, which prevents skew.
    """
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    run_starts = np.flatnonzero(
        np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
    )
    run_lengths = np.diff(run_starts, append=len(hashes))
    needs_salt = np.repeat(run_lengths >= 4, run_lengths) & (
        np.arange(len(hashes)) - np.repeat(run_starts, run_lengths) >= 2
    )
    buckets = hashes >> np.uint64(32)
    buckets[order[needs_salt]] += mix64(owners.view(np.uint64)).sum() >> np.uint64(32)
    buckets = (buckets % np.uint64(num_buckets)).astype(np.min_scalar_type(num_buckets))

    order = np.argsort(buckets, kind="stable")
    bucket_ids, sizes = np.unique(buckets[order].astype(np.int64), return_counts=True)
    columns = {"hashes": hashes[order].astype(hash_dtype), "owners": owners[order]}
    return pa.record_batch(
        {"bucket": bucket_ids}
        | {k: to_list_array(v, sizes) for k, v in columns.items()}
    )
