"""Filter out low-quality documents using two fixed rules and an isolation forest over rule statistics."""

import math
import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.frames import join_summary
from ridegauge.llm.batches import (
    to_byte_buffer,
    dense_ids,
    lengths_to_parent_indices,
    blockwise_udf,
    to_struct_array,
    split_words,
)
from ridegauge.llm.corpus import bounded_sample, text_or_empty, with_struct_fields
from ridegauge.llm.isolation import IsolationForest, fit_isolation_forest
from ridegauge.session import checkpoint

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SCORE_BINS = 1000
# The characters that each statistic counts.
COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_exclamations": "!?",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
WORD_STATISTICS = ("n_dup_lines", "n_repeat_words", "n_stutters", "n_letterless")
STATISTICS = ("n_words", "word_chars", *WORD_STATISTICS, *COUNTED_CHARACTERS)
# Isolation forest features, as (numerator, denominator) pairs of statistics.
RATIO_FEATURES = (
    *((name, "word_chars") for name in (*COUNTED_CHARACTERS, "n_words")),
    *((name, "n_words") for name in ("n_symbols", "n_exclamations", *WORD_STATISTICS)),
)
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    def count_per_doc(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    data, offsets = to_byte_buffer(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    counts = {
        name: byte_counts[:, list(chars.encode())].sum(axis=1)
        for name, chars in COUNTED_CHARACTERS.items()
    }
    n_spaces = byte_counts[:, list(string.whitespace.encode())].sum(axis=1)

    words, n_words = split_words(texts)
    encoded = pc.dictionary_encode(words)
    doc_indices = lengths_to_parent_indices(n_words)
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    has_letter = pc.match_substring_regex(encoded.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    repeats_previous = (word_ids[1:] == word_ids[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    return to_struct_array(
        n_words=n_words,
        word_chars=pc.utf8_length(texts).to_numpy() - n_spaces,
        n_dup_lines=count_per_doc(_duplicate_line_doc_indices(texts)),
        n_repeat_words=count_per_doc(
            doc_indices[_repeated_window_mask(word_ids, doc_indices)]
        ),
        n_stutters=count_per_doc(doc_indices[1:][repeats_previous]),
        n_letterless=count_per_doc(doc_indices[~has_letter[word_ids]]),
        **counts,
    )


def _duplicate_line_doc_indices(texts: pa.Array) -> np.ndarray:
    """Return the document index of each non-blank line that duplicates an earlier line in the same document."""
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    doc_indices = lengths_to_parent_indices(
        pc.list_value_length(lines_by_doc).to_numpy()
    )
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = np.sort((doc_indices << 32 | dense_ids(lines))[is_non_blank])
    return keys[1:][keys[1:] == keys[:-1]] >> 32


def _repeated_window_mask(word_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Flag words in n-grams that repeat within a document. Extends n-grams word by word, pruning unique ones."""
    starts = np.flatnonzero(
        doc_indices[REPEAT_WINDOW - 1 :] == doc_indices[: 1 - REPEAT_WINDOW]
    )
    ngram_ids = doc_indices[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids = dense_ids(ngram_ids << 32 | word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the exact counts in ``STATISTICS`` and ``base_failed``, which is true if either fixed rule fails.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines`` the non-blank lines
    that duplicate an earlier line, ``n_repeat_words`` the words in 5-grams that occur more than once, ``n_stutters``
    the words equal to the previous word and ``n_letterless`` the words without a letter. A text fails if it has fewer
    than ten words or over 20% repeated words. A null or empty text has all-zero counts and fails.
    """
    return _apply_base_rules(
        docs, blockwise_udf(_compute_statistics, _STATISTICS_SCHEMA)
    )


def _apply_base_rules(
    docs: DataFrame, statistics_udf: Callable[[Column], Column]
) -> DataFrame:
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return with_struct_fields(
        docs, statistics_udf(F.make_valid_utf8(text_or_empty()))
    ).withColumn("base_failed", failed)


def _compute_ratio_features(statistics: pa.StructArray) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    return np.column_stack(
        [
            np.minimum(counts[numerator] / np.maximum(counts[denominator], 1), 1)
            for numerator, denominator in RATIO_FEATURES
        ]
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    def score_batch(statistics: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_compute_ratio_features(statistics)))

    return F.arrow_udf(score_batch, "double")(F.struct(*STATISTICS))


class QualityModel(NamedTuple):
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    n_trees: int = 128,
    rows_per_tree: int = 256,
    seed: int = 42,
) -> QualityModel:
    """Fit a model on :func:`with_rule_statistics` output and ``labels`` (``doc_id``, ``quality``: 1 good, 0 junk).

    The forest is trained on at most ``max_training_rows`` good documents, sampled by hash. The threshold is calibrated
    on all labelled documents that pass the fixed rules. Labels with a null id or quality are ignored, and a document
    with conflicting labels counts as junk. Unless there are both good and junk examples, the model rejects nothing.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    passing_docs = statistics.filter("NOT base_failed").select("doc_id", *STATISTICS)
    labelled_docs = checkpoint(
        join_summary(passing_docs, doc_labels, ["doc_id"], "inner")
    )
    training_sample = bounded_sample(
        labelled_docs.filter("good"),
        F.xxhash64(F.lit(seed), "doc_id", *STATISTICS),
        max_training_rows,
    )
    features = _compute_ratio_features(
        training_sample.select(F.struct(*STATISTICS)).toArrow()[0].combine_chunks()
    )
    forest = fit_isolation_forest(features, n_trees, rows_per_tree, seed)

    counts = np.zeros((2, SCORE_BINS + 1))
    binned_scores = labelled_docs.select(
        "good", F.floor(_anomaly_score(forest) * SCORE_BINS).alias("step")
    )
    for is_good, score_bin, count in (
        binned_scores.groupBy("good", "step").count().collect()
    ):
        counts[int(is_good), score_bin] = count
    return QualityModel(forest, calibrate_threshold(junk=counts[0], good=counts[1]))


def calibrate_threshold(junk: np.ndarray, good: np.ndarray) -> float:
    """Return the threshold with the fewest misclassifications, given counts per score bin. Ties use the middle one."""
    if not (junk.any() and good.any()):
        return math.inf
    gain = np.cumsum(good - junk)
    best_bins = np.flatnonzero(gain == gain.max())
    return (
        float(best_bins[len(best_bins) // 2] + 1) / SCORE_BINS
        if gain.max() > max(gain[-1], 0)
        else math.inf
    )


def classify_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``anomaly_score`` and ``kept`` to :func:`with_rule_statistics` output. Rows are classified independently."""
    return statistics.withColumn(
        "anomaly_score", _anomaly_score(model.forest)
    ).withColumn("kept", _passes_quality_filter(model))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that :func:`classify_quality` keeps, unchanged. No shuffle, and one Python process per task."""

    def score_texts(texts: pa.Array) -> pa.Array:
        statistics = _compute_statistics(texts)
        counts = {name: statistics.field(name) for name in STATISTICS}
        return to_struct_array(
            **counts,
            anomaly_score=model.forest.scores(_compute_ratio_features(statistics)),
        )

    score_udf = blockwise_udf(
        score_texts, f"{_STATISTICS_SCHEMA}, anomaly_score double"
    )
    return (
        _apply_base_rules(docs.select("text", F.struct("*").alias("row")), score_udf)
        .filter(_passes_quality_filter(model))
        .select("row.*")
    )


def _passes_quality_filter(model: QualityModel) -> Column:
    return ~F.col("base_failed") & (F.col("anomaly_score") < model.threshold)
