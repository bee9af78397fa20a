"""Range-partition a corpus into shards of near-equal byte size using histogram sort."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.llm.batches import to_byte_buffer
from ridegauge.llm.corpus import text_or_empty, unique_column_name
from ridegauge.session import checkpoint

KEY_DIGITS = 32
PROBES_PER_SPLITTER = 32
# Splitters within a shard only balance task load, so they may deviate by this fraction of a range.
INNER_TOLERANCE = 0.2
# To keep rows with the same key together, a splitter may deviate by this fraction of a shard or half the largest row.
TIE_TOLERANCE = 0.01
TIE_BITS = 64
# Number of trailing sort key digits used to salt duplicate rows that must be split across a boundary.
REPEAT_DIGITS = 6
_MIN_LONG = -(2**63)


class Boundary(NamedTuple):
    """A sort key with the exact number of rows and bytes below it."""

    key: int
    rows: int
    size: int


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order_by: str | Column = "doc_id",
    tolerance: float = 1e-4,
    ranges_per_shard: int | None = None,
) -> DataFrame:
    """Add ``size`` (text length in bytes plus one), ``shard`` and ``slot`` (contiguous from 0 within the shard).

    Shards are consecutive ranges of the integer ``order_by``; pass a hash to randomise the order. Each boundary is
    within ``tolerance`` times the shard size of its target, or as close as whole rows allow. The search reads only
    keys and sizes, and the full rows are shuffled once. Each shard is further split into ``ranges_per_shard`` ranges
    (by default enough to fill the shuffle partitions), so no task sorts a whole shard.

    A null text has size 1, and null keys sort first. Rows with the same key share a shard if ``TIE_TOLERANCE`` allows;
    otherwise the skewed key is split by a hash of id and text. Rows with equal id and text are also split if they are
    that frequent, in an order that depends on the input partitioning. Shards may be empty for small inputs.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    if ranges_per_shard is None:
        ranges_per_shard = -(
            -int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // n_shards
        )
    key_col = unique_column_name(docs, "_sort_key")
    range_col = unique_column_name(docs, "_range")
    keyed = docs.withColumns(
        {
            key_col: _sort_key(order_by),
            "size": F.octet_length(text_or_empty()).cast("long") + 1,
        }
    )
    sizes = checkpoint(keyed.select(F.col(key_col).alias("key"), "size"))
    splitters, skewed_keys = find_splitters(
        sizes, n_shards, ranges_per_shard, tolerance
    )
    if skewed_keys:
        # Duplicates are salted by row position, so checkpoint them to ensure a retried task sees the same keys.
        salted = checkpoint(
            keyed.filter(F.col(key_col).isin(skewed_keys)).withColumn(
                key_col, _salt_key(F.col(key_col))
            )
        )
        keyed = keyed.filter(~F.col(key_col).isin(skewed_keys)).union(salted)
        sizes = sizes.filter(~F.col("key").isin(skewed_keys)).union(
            salted.select(key_col, "size")
        )
        splitters, _ = find_splitters(sizes, n_shards, ranges_per_shard, tolerance)

    row_offsets = np.array([0, *(splitter.rows for splitter in splitters)])
    slot_offsets = row_offsets - np.repeat(
        row_offsets[::ranges_per_shard], ranges_per_shard
    )
    rank = F.row_number().over(Window.partitionBy(range_col).orderBy(key_col))
    bucketed = keyed.withColumn(
        range_col,
        _bucket_index(F.col(key_col), [splitter.key for splitter in splitters]),
    )
    sharded = bucketed.repartitionById(len(slot_offsets), range_col).withColumns(
        {
            "shard": (F.col(range_col) / ranges_per_shard).cast("int"),
            "slot": F.lit(slot_offsets)[F.col(range_col)] + rank - 1,
        }
    )
    return sharded.drop(key_col, range_col)


def write_shards(sharded: DataFrame, out_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        out_dir
    )


def find_splitters(
    sizes: DataFrame, n_shards: int, ranges_per_shard: int, tolerance: float
) -> tuple[list[Boundary], list[str]]:
    """Find the range boundaries by iteratively probing narrower key intervals around each target.

    Also returns the skewed sort keys, at most one per boundary, that keep a boundary too far from its target.
    Each pass collects at most ``PROBES_PER_SPLITTER + 2`` counts per splitter to the driver, regardless of row count.
    """
    n_ranges = n_shards * ranges_per_shard
    max_row_size = sizes.agg(F.max("size")).first()[0]
    probes: set[int] = set()
    while True:
        edges, last_keys = _compute_histogram(sizes, sorted(probes))
        if not last_keys:
            return edges * (n_ranges - 1), []
        total_size = edges[-1].size
        splitters = []
        skewed_keys = set()
        probes_per_bucket = Counter()
        probes = set()
        for range_index in range(1, n_ranges):
            target = total_size * range_index / n_ranges
            is_inner = range_index % ranges_per_shard > 0
            max_error = total_size * (
                INNER_TOLERANCE / n_ranges if is_inner else tolerance / n_shards
            )
            bucket = bisect_right(edges, target, key=lambda edge: edge.size) - 1
            lower, upper = edges[bucket : bucket + 2]
            splitters.append(
                lower if target - lower.size <= upper.size - target else upper
            )
            probes.update((lower.key, upper.key))
            error = abs(splitters[-1].size - target)
            max_tie_error = max(
                max_error,
                max_row_size / 2,
                0 if is_inner else TIE_TOLERANCE * total_size / n_shards,
            )
            if lower.key == last_keys[bucket]:
                if error > max_tie_error:
                    skewed_keys.add(_key_to_hex(lower.key))
            elif error > (
                max_tie_error
                if _is_single_key_bucket(edges, last_keys, bucket)
                else max_error
            ):
                probes_per_bucket[bucket] += PROBES_PER_SPLITTER
        if not probes_per_bucket:
            return splitters, sorted(skewed_keys)
        for bucket, count in probes_per_bucket.items():
            probes.update(_probes_between(edges[bucket].key, last_keys[bucket], count))


def _is_single_key_bucket(
    edges: list[Boundary], last_keys: list[int], bucket: int
) -> bool:
    """Return whether a bucket contains all rows of one key and no others."""
    keys = [key >> TIE_BITS for key in (edges[bucket].key, last_keys[bucket])]
    starts_key = bucket == 0 or last_keys[bucket - 1] >> TIE_BITS < keys[0]
    ends_key = (
        bucket == len(last_keys) - 1 or edges[bucket + 1].key >> TIE_BITS > keys[1]
    )
    return starts_key and ends_key and keys[0] == keys[1]


def _probes_between(first: int, last: int, count: int) -> list[int]:
    """Return evenly spaced probes that split an interval between keys, or by tie-breaker if it has only one key."""
    shift = TIE_BITS if first >> TIE_BITS < last >> TIE_BITS else 0
    return [
        (first + (last - first) * step // count) >> shift << shift
        for step in range(1, count + 1)
    ]


def _compute_histogram(
    sizes: DataFrame, probes: Sequence[int]
) -> tuple[list[Boundary], list[int]]:
    """Return the boundaries of the non-empty buckets between the probes, and the last key of each bucket."""
    buckets = (
        sizes.groupBy(_bucket_index(F.col("key"), probes).alias("bucket"))
        .agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"))
        .collect()
    )
    edges = []
    last_keys = []
    total_rows = 0
    total_size = 0
    for _, first_key, last_key, bucket_rows, bucket_size in sorted(buckets):
        edges.append(Boundary(int(first_key, 16), total_rows, total_size))
        last_keys.append(int(last_key, 16))
        total_rows = total_rows + bucket_rows
        total_size = total_size + bucket_size
    return [
        *edges,
        Boundary(max(last_keys, default=0) + 1, total_rows, total_size),
    ], last_keys


def _sort_key(order_by: str | Column) -> Column:
    """Build an order-preserving hex sort key from ``order_by``, followed by a hash tie-breaker."""
    value = (F.col(order_by) if isinstance(order_by, str) else order_by).cast("long")
    unsigned = F.coalesce(value.bitwiseXOR(F.lit(_MIN_LONG)), F.lit(0))
    tie_breaker = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    return F.concat(
        *(F.lpad(F.hex(part), KEY_DIGITS // 2, "0") for part in (unsigned, tie_breaker))
    )


def _salt_key(key: Column) -> Column:
    """Salt ``key`` by replacing its trailing digits with a hash of the row's position, so it still sorts nearby."""
    salt = F.lpad(
        F.hex(F.xxhash64(F.monotonically_increasing_id())), KEY_DIGITS // 2, "0"
    )
    return F.concat(
        F.substring(key, 1, KEY_DIGITS - REPEAT_DIGITS),
        F.substring(salt, 1, REPEAT_DIGITS),
    )


def _key_to_hex(key: int) -> str:
    return f"{key:0{KEY_DIGITS}X}"


def _bucket_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Return the key's bucket index: the number of sorted ``boundaries`` less than or equal to it."""
    hex_boundaries = np.array(
        [_key_to_hex(boundary) for boundary in boundaries], f"S{KEY_DIGITS}"
    )

    def find_buckets(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                hex_boundaries,
                to_byte_buffer(keys)[0].view(hex_boundaries.dtype),
                side="right",
            ),
            pa.int32(),
        )

    return F.arrow_udf(find_buckets, "int")(key)
