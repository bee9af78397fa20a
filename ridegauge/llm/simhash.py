"""Find near-duplicate documents using SimHash fingerprints and Golay-code fuzzy hashing."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridegauge.frames import join_summary
from ridegauge.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    blockwise_udf,
    split_words,
)
from ridegauge.llm.components import connected_components
from ridegauge.llm.corpus import document_key, text_or_empty
from ridegauge.llm.golay import (
    INDEX_BITS,
    WORD_BITS,
    build_syndrome_table,
    find_nearby_codewords,
)
from ridegauge.session import checkpoint

HASH_SEED = 42
# Bit offset and width of each of the three fingerprint segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_HAMMING_DISTANCE = len(SEGMENTS) - 1


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's 64-bit fingerprint. A bit is set if it is set in over half of the word shingle hashes."""
    words, n_words = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())), b" "
    )[0].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    doc_idx = lengths_to_parent_indices(n_shingles)
    first_word = (
        np.arange(len(doc_idx))
        + (lengths_to_offsets(n_words) - lengths_to_offsets(n_shingles))[doc_idx]
    )
    spans = map(
        slice,
        word_starts[first_word].tolist(),
        (word_starts[first_word + width[doc_idx]] - 1).tolist(),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)),
        "<u8",
        len(doc_idx),
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(doc_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of a non-null text column as a signed long."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return blockwise_udf(
        lambda texts: pa.array(compute_fingerprints(texts, shingle_words)), "long"
    )(text)


def _golay_keys(fingerprints: DataFrame) -> DataFrame:
    """Generate up to 18 bucket keys per fingerprint by pairing each segment with each codeword near the next segment.

    If two fingerprints differ in at most two bits, some identical segment is followed (cyclically) by one that differs
    in at most one bit. For that segment pair, one fingerprint's ``home`` key is among the other's keys.
    """
    syndrome_table = build_syndrome_table()

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            segments = [
                (values >> start) & ((1 << width) - 1) for start, width in SEGMENTS
            ]
            for segment_idx, segment in enumerate(segments):
                codewords = find_nearby_codewords(
                    segments[(segment_idx + 1) % len(segments)], syndrome_table
                )
                row, rank = np.nonzero(codewords >= 0)
                key = (
                    segment_idx << WORD_BITS | segment[row]
                ) << INDEX_BITS | codewords[row, rank]
                yield pa.record_batch(
                    {"key": key, "fingerprint": values[row], "home": rank == 0}
                )

    return fingerprints.select("fingerprint").mapInArrow(
        generate_keys, "key long, fingerprint long, home boolean"
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 2, bucket_limit: int = 32
) -> DataFrame:
    """Build ``high``-``low`` edges between distinct fingerprints within ``max_distance`` bits of each other.

    The edges yield the same connected components as an all-pairs comparison. Candidates come from joining keys to home
    keys and are verified by Hamming distance. A hot key (the home key of more than ``bucket_limit`` fingerprints) is
    not expanded into pairs: all fingerprints with that key go to :func:`_build_midpoint_edges`, with no loss of recall.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_HAMMING_DISTANCE}")
    keys = _golay_keys(fingerprints)
    home_keys = keys.filter("home").select("key", F.col("fingerprint").alias("low"))
    hot_keys = (
        home_keys.groupBy("key")
        .count()
        .filter(F.col("count") > bucket_limit)
        .select("key")
    )
    index = join_summary(home_keys, hot_keys, ["key"], "left_anti").unionByName(
        hot_keys, allowMissingColumns=True
    )
    is_near = (F.col("high") > F.col("low")) & (
        F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= max_distance
    )
    probes = keys.select("key", F.col("fingerprint").alias("high"))
    matches = checkpoint(
        probes.join(index, "key")
        .filter(F.col("low").isNull() | is_near)
        .select("high", "low")
    )
    hot_members = (
        matches.filter("low IS NULL")
        .select(F.col("high").alias("fingerprint"))
        .distinct()
    )
    return matches.filter("low IS NOT NULL").unionByName(
        _build_midpoint_edges(hot_members, max_distance).filter(is_near)
    )


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges for a dense set of fingerprints in linear time by grouping on midpoints.

    Any two near fingerprints share a midpoint, a value within one bit of both. Each midpoint has at most 65
    fingerprints, all within two bits of each other, so a star graph is enough to connect them.
    """
    flip_masks = F.lit(np.append(1 << np.arange(64), 0))
    exploded = fingerprints.select("fingerprint", F.explode(flip_masks).alias("flip"))
    groups = exploded.groupBy(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint")
    )
    members = groups.agg(F.collect_list("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    midpoint_if_member = F.when(
        F.array_contains("members", F.col("midpoint")), F.col("midpoint")
    )
    centre = F.array_min("members") if max_distance == 2 else midpoint_if_member
    return members.select(F.explode("members").alias("high"), centre.alias("low"))


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``document`` key, ``fingerprint`` and cluster ``root``, and each root's ``leader`` document."""
    fingerprints = checkpoint(
        docs.select(
            document_key().alias("document"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    edges = build_fingerprint_edges(
        fingerprints.select("fingerprint").distinct(), max_distance, bucket_limit
    )
    members = join_summary(
        fingerprints,
        connected_components(edges).toDF("fingerprint", "root"),
        ["fingerprint"],
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    nulls_last = F.struct(F.col("document.doc_id").isNull(), "document")
    return members, members.groupBy("root").agg(
        F.min(nulls_last)["document"].alias("leader")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 32,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component) for each input row.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits. Words are split on ASCII
    whitespace and A-Z is lowercased; a text with fewer than ``shingle_words`` words is one shingle. Fingerprints are
    deduplicated before the search, so a large group of exact duplicates costs no more than one document.

    Null texts and texts without words have fingerprint zero and are matched normally. Rows with a null id are also
    matched, but ``component_id`` is null only if every id in the group is null. Rows that share an id are matched
    independently by their text.
    """
    members, representatives = _cluster_documents(
        docs, shingle_words, max_distance, bucket_limit
    )
    labelled = join_summary(members, representatives, ["root"])
    return labelled.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 32,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by :func:`find_near_duplicate_groups`.

    Ties are broken by a hash of the text and then by the other columns, so exactly one duplicate row is kept.
    """
    _, representatives = _cluster_documents(
        docs, shingle_words, max_distance, bucket_limit
    )
    keyed = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    window = Window.partitionBy("document").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduped = keyed.withColumn("copy", F.row_number().over(window)).filter("copy = 1")
    return deduped.join(
        representatives.select(F.col("leader").alias("document")),
        "document",
        "left_semi",
    ).select("row.*")
