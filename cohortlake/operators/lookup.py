"""Look up a batch of keys in a table of any size, without a full scan or shuffle of the table.

Rows are matched on a 64-bit key hash, which is uniformly distributed regardless of the keys. The
lookup is a semi-join that Spark optimises in four ways:

- Dynamic partition pruning skips the ``key_range`` partitions that contain none of the hashes.
- A predicate on the hashes is pushed down to Parquet, which skips sorted row groups and pages using
  min/max statistics, and also skips row groups using Bloom filters.
- A small set of hashes is broadcast, so only matching rows leave the scan stage.
- For a larger set, Spark builds a runtime Bloom filter that drops rows before the shuffle.

``cohortlake.session.LOOKUP_OPTIONS`` has the relevant settings. Without them, lookups are still
correct but read more data.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.frames import observe_metrics, project, rewritten, union_all
from cohortlake.operators.joins import NARROW_ROW_BYTES, broadcast_if_small, join
from cohortlake.session import IN_FILTER_PUSHDOWN_THRESHOLD

KEY_HASH, KEY_RANGE = "key_hash", "key_range"

# A write of a known size is partitioned into ranges of at most this many bytes.
RANGE_BYTES = 1024**3
_MAX_RANGE_BITS = 16

# A lookup reads one Parquet page per key, so keep pages small.
PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 100,
    f"parquet.enable.dictionary#{KEY_HASH}": False,
    f"parquet.bloom.filter.enabled#{KEY_HASH}": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}

# Above this many hashes, only the join is used. Otherwise they are also pushed down as a predicate,
# but only for files that take longer to scan than the predicate takes to prepare.
MAX_PUSHED_KEYS = 50_000
_FILE_BYTES_PER_PUSHED_KEY = 256
_MIN_PRUNED_BYTES = 256 * 1024

_MIN_WRITE_PARTITIONS = 64


def key_hash(columns: Sequence[str]) -> str:
    """Build the SQL hash of a key. It depends on the column types, and null keys are hashed too."""
    return f"xxhash64({', '.join(columns)})"


def _key_range_expr(bits: int) -> str:
    """Build a range id from the hash's top ``bits``; a leading 1 keeps it unique across widths."""
    return f"shiftrightunsigned(shiftrightunsigned({KEY_HASH}, 1), {63 - bits}) + {1 << bits}"


def cluster_by_key_hash(rows: DataFrame, expected_bytes: int) -> DataFrame:
    """Derive ``key_range`` from ``key_hash`` and cluster rows so each file covers its own hashes.

    Hashes are uniformly distributed, so fixed slice boundaries need no sampling. Rebalancing
    coalesces small slices into one file and splits skewed ones.
    """
    range_bits = min((expected_bytes // RANGE_BYTES).bit_length(), _MAX_RANGE_BITS)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, _MIN_WRITE_PARTITIONS, 4 << range_bits)
    range_exprs = {
        KEY_RANGE: _key_range_expr(range_bits),
        "_slice": _key_range_expr(num_partitions.bit_length()),
    }
    rebalanced = project(rows, "*", **range_exprs).hint(
        "rebalance", num_partitions, "_slice"
    )
    return rebalanced.drop("_slice").sortWithinPartitions(KEY_RANGE, KEY_HASH)


@dataclass(frozen=True)
class KeySet:
    """A set of distinct key hashes, materialised so that Spark has accurate size statistics.

    Lookups match on the hash, so a rare collision can return rows with other keys. Follow up with
    a join on the key itself where exact matches are required.
    """

    columns: Sequence[str]
    hashes: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> "KeySet":
        """Build a key set from the given key columns of ``rows``."""
        hashes, observation = observe_metrics(
            project(rows, **{KEY_HASH: key_hash(columns)}).distinct(),
            count="count(*)",
            lowest=f"coalesce(min({KEY_HASH}), 0)",
        )
        materialised = rewritten(hashes)
        metrics = observation.get
        # Add a no-op filter: Spark only builds runtime filters from a join side that is filtered.
        return cls(
            columns,
            materialised.filter(F.col(KEY_HASH) >= metrics["lowest"]),
            metrics["count"],
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return matching rows from any table layout. Scans all rows but shuffles only matches."""
        return self._joined(
            project(rows, "*", **{KEY_HASH: key_hash(self.columns)})
        ).drop(KEY_HASH)

    def among_sorted(self, scan: DataFrame, write_sizes: Iterable[int]) -> DataFrame:
        """Return matching rows from Parquet files laid out by :func:`cluster_by_key_hash`.

        ``write_sizes`` gives the size in bytes of each write in the scan. It is consumed only until
        the total reaches the pushdown threshold.
        """
        min_pushdown_bytes = max(
            self.count * _FILE_BYTES_PER_PUSHED_KEY, _MIN_PRUNED_BYTES
        )
        if not self.count:
            return scan.limit(0)
        for stored_bytes in accumulate(write_sizes, initial=0):
            if stored_bytes >= min_pushdown_bytes:
                break
        if stored_bytes < _MIN_PRUNED_BYTES:
            return self._joined(scan)
        scans = [scan]
        if self.count <= MAX_PUSHED_KEYS and stored_bytes >= min_pushdown_bytes:
            is_large_file = F.col("_metadata.file_size") >= min_pushdown_bytes
            scans = [
                scan.filter(is_large_file).filter(self._predicate()),
                scan.filter(~is_large_file),
            ]
        # There are 2 ** 17 ranges across all bit widths, which bounds the size of this broadcast.
        range_exprs = ", ".join(map(_key_range_expr, range(_MAX_RANGE_BITS + 1)))
        key_ranges = project(
            self.hashes, **{KEY_RANGE: f"explode(array({range_exprs}))"}
        ).distinct()
        pruned_scans = (
            df.join(F.broadcast(key_ranges), KEY_RANGE, "left_semi") for df in scans
        )
        return union_all(map(self._joined, pruned_scans))

    def _joined(self, rows: DataFrame) -> DataFrame:
        hashes = broadcast_if_small(self.hashes, self.count * NARROW_ROW_BYTES)
        return join(rows, hashes, KEY_HASH, "left_semi")

    def _predicate(self) -> str:
        """Build a predicate from short IN lists, as Parquet prunes long ones by min/max only."""
        hashes = sorted(self.hashes.toArrow()[KEY_HASH].to_pylist())
        return " OR ".join(
            f"({KEY_HASH} >= {batch[0]}L AND {KEY_HASH} <= {batch[-1]}L"
            f" AND {KEY_HASH} IN ({', '.join(f'{value}L' for value in batch)}))"
            for batch in batched(hashes, IN_FILTER_PUSHDOWN_THRESHOLD)
        )
