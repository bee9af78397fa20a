"""Detect benchmark items in documents using windowed SimHash and multi-index hashing. Runs entirely in the JVM.

A window is a span with the same word count as an item. It matches the item if their fingerprints are within a Hamming
radius and the weighted Jaccard similarity of their shingles meets a threshold. Each occurrence of a shingle is
weighted by its length in characters.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.frames import join_summary
from ridegauge.llm.corpus import document_key, let, text_or_empty, join_on_document_key
from ridegauge.session import checkpoint

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
FINGERPRINT_BITS = 64
# Broadcast up to this many benchmark shingle hashes (about 50 bytes each); use a shuffle join above that.
MAX_BROADCAST_SHINGLES = 4_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters. At similarity 0.8, fingerprints differ in 10 bits on average and at most 17 for 99% of pairs."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self):
        is_valid_index = self.radius >= 0 and 2 <= self.blocks <= FINGERPRINT_BITS
        if not (
            is_valid_index and self.shingle_words >= 1 and 0 < self.min_similarity <= 1
        ):
            raise ValueError(f"cannot match with {self}")


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda total, value: total + value
    )


def _weights(shingles: Column) -> Column:
    return F.transform(shingles, lambda shingle: F.length(shingle))


def _simhash(shingles: Column) -> Column:
    """Compute the SimHash fingerprint, setting each bit by strict weighted majority of the shingle hashes."""

    def accumulate(acc: Column, feature: Column) -> Column:
        return F.transform(
            acc,
            lambda total, bit: total
            + feature["weight"] * (2 * F.bit_get(feature["hash"], bit) - 1),
        )

    features = F.transform(
        shingles,
        lambda x: F.struct(F.xxhash64(x).alias("hash"), F.length(x).alias("weight")),
    )
    bit_sums = F.aggregate(
        features, F.array_repeat(F.lit(0).cast("long"), FINGERPRINT_BITS), accumulate
    )
    return _array_sum(
        F.zip_with(
            bit_sums,
            F.lit(1 << np.arange(FINGERPRINT_BITS)),
            lambda total, bit: F.when(total > 0, bit).otherwise(0),
        )
    )


def _with_fingerprint(df: DataFrame, config: MatchConfig) -> DataFrame:
    """Add ``shingles`` and ``fingerprint`` columns from ``words``, capping the shingle width at the item ``size``."""
    words = F.col("words")
    width = F.least("size", F.lit(config.shingle_words))
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    shingled = df.withColumn(
        "shingles",
        F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, width), " ")
        ),
    )
    return shingled.withColumn(
        "fingerprint", F.explode(F.array(_simhash(F.col("shingles"))))
    )


def weighted_jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the exact weighted Jaccard similarity of two shingle arrays in one pass over their sorted union."""

    def tag_side(shingles: Column, side: int) -> Column:
        return F.transform(
            shingles,
            lambda shingle: F.struct(
                shingle.alias("shingle"), F.lit(side).alias("side")
            ),
        )

    def make_state(shingle: Column, unpaired: Column, shared: Column) -> Column:
        return F.struct(
            shingle.alias("shingle"),
            unpaired.alias("unpaired"),
            shared.cast("long").alias("shared"),
        )

    def accumulate(acc: Column, entry: Column) -> Column:
        unpaired = F.when(
            acc["shingle"] == entry["shingle"], acc["unpaired"]
        ).otherwise(0)
        matched_weight = F.when(
            (entry["side"] > 0) & (unpaired > 0), F.length(entry["shingle"])
        ).otherwise(0)
        return make_state(
            entry["shingle"], unpaired - entry["side"], acc["shared"] + matched_weight
        )

    union = F.sort_array(F.concat(tag_side(left, -1), tag_side(right, 1)))
    intersection_weight = F.aggregate(
        union, make_state(F.lit(""), F.lit(0), F.lit(0)), accumulate
    )["shared"]
    return let(
        intersection_weight,
        lambda overlap: overlap
        / (_array_sum(_weights(F.concat(left, right))) - overlap),
    )


def _find_shared_shingles(
    texts: DataFrame, items: DataFrame, config: MatchConfig, broadcast_limit: int
) -> DataFrame:
    """Find each ``position`` in a ``document`` where a benchmark shingle starts, per item ``size``.

    ``needed`` is the minimum number of shingles that such an item must share with a window. With fewer, even its
    highest-weighted shingles cannot reach the similarity threshold.
    """
    weights = F.sort_array(_weights(F.col("shingles")), asc=False)

    def accumulate(acc: Column, weight: Column) -> Column:
        below_threshold = acc["missing"] > 1e-6
        return F.struct(
            (acc["missing"] - weight).alias("missing"),
            (acc["n"] + below_threshold.cast("int")).alias("n"),
        )

    initial = F.struct(
        (_array_sum(weights) * float(config.min_similarity)).alias("missing"),
        F.lit(0).alias("n"),
    )
    shingle_index = (
        items.select(
            "size",
            "shingles",
            F.greatest(F.aggregate(weights, initial, accumulate)["n"], F.lit(1)).alias(
                "needed"
            ),
        )
        .select("size", "needed", F.explode("shingles").alias("shingle"))
        .groupBy(F.xxhash64("shingle").alias("hash"), "size")
        .agg(F.min("needed").alias("needed"))
    )
    width = F.least("size", F.lit(config.shingle_words))
    n_shingles, widths = items.agg(
        F.sum(F.size("shingles")), F.collect_set(width)
    ).first()
    if (n_shingles or 0) <= broadcast_limit:
        shingle_index = F.broadcast(shingle_index)

    shifted_words = (
        F.slice("words", i + 1, F.size("words")).alias(f"w{i}")
        for i in range(config.shingle_words)
    )
    ngrams = texts.select("document", _tokenize(F.col("text")).alias("words"))
    ngrams = ngrams.select(
        "document", F.posexplode(F.arrays_zip(*shifted_words)).alias("position", "run")
    )
    hashes = [
        F.xxhash64(F.concat_ws(" ", *(f"run.w{i}" for i in range(n))))
        for n in sorted(widths) or [1]
    ]
    return ngrams.select(
        "document", "position", F.explode(F.array(*hashes)).alias("hash")
    ).join(shingle_index, "hash")


def _find_candidate_windows(
    texts: DataFrame, shared_shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the ``start`` and ``words`` of each item-sized window with enough benchmark shingles to possibly match."""
    positions = F.col("positions")
    n_shingles = F.greatest(F.col("size") - config.shingle_words + 1, F.lit(1))

    def get_window_starts(position: Column, index: Column) -> Column:
        last_needed = F.get(positions, index + F.col("needed") - 1)
        min_start = F.greatest(
            last_needed - n_shingles + 1, F.get(positions, index - 1) + 1, F.lit(0)
        )
        return F.when(
            last_needed.isNotNull() & (min_start <= position),
            F.sequence(min_start, position),
        )

    spans = (
        shared_shingles.groupBy("document", "size")
        .agg(
            F.min("needed").alias("needed"),
            F.sort_array(F.collect_set("position")).alias("positions"),
        )
        .withColumn(
            "start",
            F.explode(
                F.flatten(F.array_compact(F.transform(positions, get_window_starts)))
            ),
        )
        .groupBy("document")
        .agg(F.collect_list(F.struct("size", "start")).alias("places"))
    )

    def extract_windows(words: Column) -> Column:
        valid_spans = F.filter(
            "places",
            lambda span: (span["start"] == 0)
            | (span["start"] + span["size"] <= F.size(words)),
        )
        return F.transform(
            valid_spans,
            lambda span: span.withField(
                "words", F.slice(words, span["start"] + 1, span["size"])
            ),
        )

    candidate_docs = join_summary(texts, spans, ["document"], "inner")
    return candidate_docs.select(
        "document", F.inline(let(_tokenize(F.col("text")), extract_windows))
    )


def _explode_blocking_keys(
    df: DataFrame, config: MatchConfig, max_bit_flips: int
) -> DataFrame:
    """Emit one row per fingerprint ``block`` and ``value`` within Hamming distance ``max_bit_flips`` of that block."""
    boundaries = [
        FINGERPRINT_BITS * i // config.blocks for i in range(config.blocks + 1)
    ]

    def get_block_values(start: int, end: int) -> Column:
        bit_subsets = (
            bits
            for count in range(max_bit_flips + 1)
            for bits in combinations(range(end - start), count)
        )
        flip_masks = np.array([sum(1 << bit for bit in bits) for bits in bit_subsets])
        value = F.shiftrightunsigned("fingerprint", start).bitwiseAND(
            (1 << (end - start)) - 1
        )
        return F.transform(F.lit(flip_masks), lambda mask: value.bitwiseXOR(mask))

    blocks = F.array(*(get_block_values(*bounds) for bounds in pairwise(boundaries)))
    return df.select("*", F.posexplode(blocks).alias("block", "value")).withColumn(
        "value", F.explode("value")
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, broadcast_limit: int
) -> DataFrame:
    """Return ``document``, ``item_id``, ``start``, ``size``, ``distance`` and ``similarity`` per matching window."""
    tokenized = benchmark.select(
        "item_id", _tokenize(text_or_empty()).alias("words")
    ).distinct()
    items = checkpoint(
        _with_fingerprint(
            tokenized.withColumn("size", F.size("words")).filter("size > 0"), config
        )
    )
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    windows = checkpoint(
        _find_candidate_windows(
            texts, _find_shared_shingles(texts, items, config, broadcast_limit), config
        )
    )

    # Fingerprints within the radius differ in at most radius // blocks bits in some block, so the index misses no match.
    index = _explode_blocking_keys(
        items.select("size", "fingerprint").distinct(),
        config,
        config.radius // config.blocks,
    )
    probes = _explode_blocking_keys(
        _with_fingerprint(windows.select("size", "words").distinct(), config), config, 0
    )
    candidates = (
        probes.join(
            index.withColumnRenamed("fingerprint", "item_print"),
            ["size", "block", "value"],
        )
        .withColumn(
            "distance",
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))),
        )
        .filter(F.col("distance") <= config.radius)
        .select("size", "words", "shingles", "item_print", "distance")
        .distinct()
    )
    item_shingles = items.selectExpr(
        "size", "fingerprint AS item_print", "item_id", "shingles AS item_shingles"
    )
    similarity = weighted_jaccard_similarity(F.col("shingles"), F.col("item_shingles"))
    verified = (
        candidates.join(item_shingles, ["size", "item_print"])
        .withColumn("similarity", F.explode(F.array(similarity)))
        .filter(F.col("similarity") >= config.min_similarity)
    )
    matches = windows.join(verified, ["size", "words"])
    return matches.select(
        "document", "item_id", "start", "size", "distance", "similarity"
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    broadcast_limit: int = MAX_BROADCAST_SHINGLES,
) -> DataFrame:
    """Find every document window that matches an item of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the window's zero-based ``start`` and ``size`` in words, the Hamming ``distance``
    and the ``similarity``. Words are case-insensitive sequences of letters and digits. Windows with too few benchmark
    shingles to reach the similarity threshold are pruned before fingerprinting, which does not affect the result.

    Documents and items whose text is null or has no words never match. An item shorter than a shingle is treated as
    one shingle, and a document shorter than an item as one window. Documents and items are deduplicated by ID and text.
    """
    matches = _find_matching_windows(
        docs, benchmark, config, broadcast_limit
    ).distinct()
    return matches.select("document.doc_id", *matches.columns[1:])


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted ``item_ids`` of matching items and the maximum ``similarity``.

    See :func:`find_benchmark_matches` for the matching rules. Clean documents have empty ``item_ids`` and a null
    ``similarity``.
    """
    matches_by_doc = _find_matching_windows(
        docs, benchmark, config, MAX_BROADCAST_SHINGLES
    ).groupBy("document")
    summary = matches_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("ids"),
        F.max("similarity").alias("best"),
    )

    def add_contamination_columns(df: DataFrame, summary_cols) -> DataFrame:
        item_ids = F.coalesce(summary_cols["ids"], F.array())
        max_similarity = summary_cols["best"]
        return df.withColumns(
            {
                "contaminated": max_similarity.isNotNull(),
                "item_ids": item_ids,
                "similarity": max_similarity,
            }
        )

    return join_on_document_key(docs, summary, add_contamination_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_matches`, leaving other rows unchanged."""
    match_counts = (
        _find_matching_windows(docs, benchmark, config, MAX_BROADCAST_SHINGLES)
        .groupBy("document")
        .count()
    )
    return join_on_document_key(
        docs,
        match_counts,
        lambda df, summary_cols: df.filter(summary_cols["count"].isNull()),
    )
