"""Exact substring deduplication: remove every long substring that occurs more than once in the corpus.

A *window* is a substring of the minimum length, and its *anchor* (minimizer) is the smallest hash of the shorter
substrings in it. Equal windows have equal anchors, so texts are split into overlapping *fragments*, each a run of
windows with the same anchor, and fragments that share an anchor are suffix-sorted together across documents. Only
hashes and positions are shuffled to find which fragments need sorting.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ridegauge.frames import join_summary, aggregate_by
from ridegauge.llm.batches import (
    BLOCK_BYTES,
    to_binary_array,
    block_slices,
    to_byte_buffer,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_struct_array,
)
from ridegauge.llm.collection_bwt import find_repeat_offsets
from ridegauge.llm.corpus import document_key, text_or_empty
from ridegauge.llm.fragments import split_into_fragments
from ridegauge.session import checkpoint, shared_folder

COLLECTION_BYTES = 1 << 19
_SPAN_SCHEMA = "document struct<doc_id: long, text_hash: long>, start int, end int"
_ANCHOR_SCHEMA = "anchor long, loops boolean"


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 200, max_variants: int = 20_000
) -> DataFrame:
    """Return one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes.

    Texts are read as UTF-8 bytes. A byte is removed if it is in a ``min_length``-byte substring that also occurs at
    another position, even in the same text. All occurrences are removed, and a span may split a multi-byte character.

    Fragments are first deduplicated by anchor and 64-bit digest. A fragment skips sorting if it is then the only one
    for its anchor and cannot repeat internally (``loops`` is false). To avoid skew, an anchor with over
    ``max_variants`` distinct fragments has its windows counted across the cluster instead of sorted in one task, with
    the same result. The sort writes its files to the shared folder, which PyArrow must be able to open.

    Nothing is removed from null, empty or short texts. Matching ignores ids, so duplicate rows have all bytes removed.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = docs.select(
        document_key().alias("document"), text_or_empty().cast("binary").alias("bytes")
    )
    extract = partial(_extract_fragments, min_length=min_length)
    anchors = texts.mapInArrow(
        lambda batches: extract(batches, described=False), _ANCHOR_SCHEMA
    )
    fragments = texts.mapInArrow(
        lambda batches: extract(batches, described=True),
        f"{_ANCHOR_SCHEMA}, digest long, {_SPAN_SCHEMA}",
    )
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(F.expr("sum(1 + int(loops)) AS times"))
        .filter("times > 1")
    )
    candidates = checkpoint(
        join_summary(fragments, repeated_anchors, ["anchor"], "left_semi")
    )

    first_occurrence = F.min(F.struct("document", "start", "end")).alias("first")
    variants = checkpoint(
        candidates.groupBy("anchor", "digest", "loops").agg(
            F.count("*").alias("copies"), first_occurrence
        )
    )
    anchor_stats = aggregate_by(
        variants,
        ["anchor"],
        n_variants="count(*)",
        any_loops="max(loops)",
        fewest="min(copies)",
    )
    unresolved_anchors = anchor_stats.filter(
        "fewest = 1 AND (n_variants > 1 OR any_loops)"
    )
    unresolved_variants = join_summary(
        variants, unresolved_anchors, ["anchor"], "inner"
    )
    unresolved_fragments = checkpoint(
        unresolved_variants.select(
            "first.*", "anchor", (F.col("n_variants") > max_variants).alias("crowded")
        )
    )
    fragments_with_bytes = _with_fragment_bytes(unresolved_fragments, texts)
    duplicates = join_summary(
        candidates, variants.filter("copies > 1"), ["anchor", "digest"], "left_semi"
    )
    spans = duplicates.select("document", "start", "end").union(
        _find_repeats_by_suffix_sort(
            fragments_with_bytes.filter("NOT crowded"), min_length
        )
    )
    if not unresolved_fragments.filter("crowded").isEmpty():
        spans = spans.union(
            _find_repeats_by_hash_count(
                unresolved_fragments.filter("crowded"),
                fragments_with_bytes.filter("crowded"),
                min_length,
            )
        )

    spans_by_doc = spans.groupBy("document").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "spans array<struct<start: long, end: long>>, kept binary"
    )
    return (
        join_summary(texts, spans_by_doc, ["document"])
        .select(
            "document.doc_id",
            F.length("bytes").cast("long").alias("n_bytes"),
            remove_spans_udf("bytes", "spans").alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], min_length: int, described: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each fragment's anchor and ``loops`` flag, plus its location and digest if ``described`` is set."""
    for rows in (
        batch[block]
        for batch in batches
        for block in block_slices(batch["bytes"], BLOCK_BYTES)
    ):
        data, offsets = to_byte_buffer(rows["bytes"])
        fragments = split_into_fragments(data, offsets, min_length)
        columns = {"anchor": fragments.anchor, "loops": fragments.loops}
        if described:
            fragment_bytes = map(
                data.tobytes().__getitem__,
                map(slice, fragments.start.tolist(), fragments.end.tolist()),
            )
            columns["digest"] = np.fromiter(
                map(xxh3_64_intdigest, fragment_bytes), np.uint64
            ).view(np.int64)
            columns["document"] = rows["document"].take(fragments.text)
            columns["start"], columns["end"] = (
                np.int32(positions - offsets[fragments.text])
                for positions in (fragments.start, fragments.end)
            )
        yield pa.record_batch(columns)


def _with_fragment_bytes(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each fragment's ``bytes``."""

    def slice_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[block]
            for batch in batches
            for block in block_slices(batch["bytes"], BLOCK_BYTES)
        ):
            fragment_batch, doc_bytes = (
                pa.RecordBatch.from_struct_array(rows["wanted"].flatten()),
                rows["bytes"].to_pylist(),
            )
            doc_indices = lengths_to_parent_indices(
                pc.list_value_length(rows["wanted"]).to_numpy()
            ).tolist()
            locations = zip(
                doc_indices,
                fragment_batch["start"].to_pylist(),
                fragment_batch["end"].to_pylist(),
            )
            yield fragment_batch.append_column(
                "bytes",
                pa.array([doc_bytes[row][start:end] for row, start, end in locations]),
            )

    fragments_by_doc = fragments.groupBy("document").agg(
        F.collect_list(F.struct("*")).alias("wanted")
    )
    source_docs = join_summary(texts, fragments_by_doc, ["document"], "inner")
    return source_docs.mapInArrow(
        slice_fragments, f"{_SPAN_SCHEMA}, anchor long, crowded boolean, bytes binary"
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted fragments into batches of about ``COLLECTION_BYTES`` without splitting an anchor."""
    buffer, size, last_anchor = [], 0, None
    for batch in batches:
        start = 0
        lengths = pc.binary_length(batch["bytes"]).to_pylist()
        for row, (anchor, length) in enumerate(
            zip(batch["anchor"].to_pylist(), lengths)
        ):
            if size >= COLLECTION_BYTES and anchor != last_anchor:
                yield pa.concat_batches([*buffer, batch[start:row]])
                buffer, size, start = [], 0, row
            size, last_anchor = size + length, anchor
        buffer.append(batch[start:])
    if size:
        yield pa.concat_batches(buffer)


def _merged(
    starts: np.ndarray, ends: np.ndarray, parent_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans that share a parent index. Spans must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] > max_ends[:-1]) | (
        parent_indices[1:] != parent_indices[:-1]
    )
    return (
        starts[is_run_start],
        max_ends[np.roll(is_run_start, -1)],
        parent_indices[is_run_start],
    )


def _find_repeats_by_suffix_sort(fragments: DataFrame, min_length: int) -> DataFrame:
    """Find the spans of repeated windows from the common prefixes of each collection's sorted suffixes."""
    spark = fragments.sparkSession
    scratch_dir = shared_folder(spark)

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collection in _rebatch_by_anchor(batches):
            data, offsets = to_byte_buffer(collection["bytes"])
            repeat_offsets = find_repeat_offsets(data, offsets, min_length, scratch_dir)
            starts, ends, fragment_indices = _merged(
                repeat_offsets,
                repeat_offsets + min_length,
                np.searchsorted(offsets, repeat_offsets, side="right") - 1,
            )
            shift = (collection["start"].to_numpy() - offsets[:-1])[fragment_indices]
            columns = [
                collection["document"].take(fragment_indices),
                *((positions + shift).astype(np.int32) for positions in (starts, ends)),
            ]
            yield pa.record_batch(columns, ["document", "start", "end"])

    # Sorting costs far more per byte than shuffling, so fix the partition count to stop AQE from coalescing by size.
    repartitioned = fragments.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "anchor"
    )
    return (
        repartitioned.distinct()
        .sortWithinPartitions("anchor")
        .mapInArrow(find_spans, _SPAN_SCHEMA)
    )


def _find_repeats_by_hash_count(
    fragments: DataFrame, fragments_with_bytes: DataFrame, min_length: int
) -> DataFrame:
    """Find the spans of repeated windows by excluding windows whose 128-bit digest occurs only once."""
    span_cols = ["document", "start", "end"]
    offsets = F.sequence(F.lit(0), F.col("end") - F.col("start") - min_length)
    windows = fragments_with_bytes.withColumn("offset", F.explode(offsets))
    windows_by_digest = windows.groupBy(
        F.unhex(F.md5(F.substring("bytes", F.col("offset") + 1, F.lit(min_length))))
    )
    unique_windows = windows_by_digest.agg(
        F.count("*").alias("n"), F.min(F.struct(*span_cols, "offset")).alias("only")
    ).filter("n = 1")
    with_unique_offsets = fragments.select(*span_cols).unionByName(
        unique_windows.select("only.*"), allowMissingColumns=True
    )
    repeat_offsets = with_unique_offsets.groupBy(*span_cols).agg(
        F.array_except(offsets, F.collect_list("offset")).alias("offsets")
    )
    return repeat_offsets.withColumn("offset", F.explode("offsets")).selectExpr(
        "document", "start + offset AS start", f"start + offset + {min_length} AS end"
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge and remove each text's spans, returning the merged spans and the remaining bytes."""
    data, offsets = to_byte_buffer(texts)
    doc_indices = lengths_to_parent_indices(
        pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (
        field.to_numpy() + offsets[doc_indices] for field in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    starts, ends, doc_indices = _merged(starts[order], ends[order], doc_indices[order])
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    merged_spans = to_struct_array(
        start=starts - offsets[doc_indices], end=ends - offsets[doc_indices]
    )
    return to_struct_array(
        spans=pa.ListArray.from_arrays(span_offsets, merged_spans),
        kept=to_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    )
