from collections import Counter
from math import log10
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridegauge.llm.backoff import (
    END,
    BackoffAutomaton,
    DirichletSmoothing,
    extract_ngrams,
)
from ridegauge.llm.language_model import MAX_FAN_IN, score_documents
from ridegauge.llm.queries import language_model_scores
from ridegauge.llm.varints import pack_varints, unpack_varints
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    documents,
    prose,
    with_clashing_columns,
)

ROWS = [
    *(
        (doc_id, f"The cat sat on the mat {prose(doc_id % 5, 200)} THE CAT")
        for doc_id in range(12)
    ),
    *EDGE_CASE_ROWS,
]


def is_training(doc_id) -> bool:
    return doc_id is not None and doc_id % 3 != 0


def brute_force_scores(order: int) -> list[tuple]:
    def build_ngrams(text):
        tokens = ["start", *split_ascii_words(text), "end"]
        return [
            tuple(tokens[max(0, i + 1 - order) : i + 1]) for i in range(1, len(tokens))
        ]

    train_ngrams = [
        ngram
        for doc_id, text in ROWS
        if is_training(doc_id)
        for ngram in build_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    context_counts = Counter(
        ngram[start:-1] for ngram in train_ngrams for start in range(len(ngram))
    )
    smoothed_total = len(train_ngrams) + len({ngram[-1] for ngram in train_ngrams}) + 1

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / smoothed_total
        prior_mass = (
            DirichletSmoothing().scale
            * max(context_counts[ngram[:-1]], 1) ** DirichletSmoothing().growth
        )
        return (counts[ngram] + prior_mass * compute_probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior_mass
        )

    def build_score_row(doc_id, ngrams):
        n_known = sum(ngram[-1:] in counts for ngram in ngrams)
        scores = (
            sum(log10(compute_probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            doc_id,
            not is_training(doc_id),
            len(ngrams),
            n_known,
            len(train_ngrams),
            *scores,
        )

    return [build_score_row(doc_id, build_ngrams(text)) for doc_id, text in ROWS]


@pytest.mark.parametrize(
    "order, block_bytes, fan_in",
    [
        (1, 1 << 20, MAX_FAN_IN),
        (2, 1 << 20, MAX_FAN_IN),
        (4, 3000, MAX_FAN_IN),
        pytest.param(3, 1000, 3, id="tiers of relays"),
    ],
)
def test_scores_match_the_recursive_definition(spark, order, block_bytes, fan_in):
    docs_df = with_clashing_columns(documents(spark, ROWS))
    result = score_documents(
        docs_df, F.col("doc_id") % 3 != 0, order, block_bytes=block_bytes, fan_in=fan_in
    ).collect()
    sorted_results = (
        sorted(rows, key=lambda row: (repr(row[0]), row[-1]))
        for rows in (result, brute_force_scores(order))
    )
    for actual, expected in zip(*sorted_results, strict=True):
        assert actual[:-2] == expected[:-2] and actual[-2:] == pytest.approx(
            expected[-2:], rel=1e-10
        )


def test_probabilities_sum_to_one_in_every_state():
    tokens = np.concatenate(
        [[END], np.random.default_rng(0).integers(5, size=80), [END]]
    )
    levels = list(extract_ngrams(tokens, 6, order=3))
    counts = [
        np.bincount(ngrams.ending_at[1:] + 1, minlength=len(ngrams.word) + 1)[1:]
        for ngrams in levels
    ]
    automaton = BackoffAutomaton(
        levels, counts, 81 + 5 + 1, DirichletSmoothing(scale=2)
    )
    for state in range(len(automaton.failure_targets)):
        assert (
            10 ** automaton.step(np.full(6, state), np.arange(6))
        ).sum() == pytest.approx(1)


def test_model_beats_unigrams_on_held_out_documents(spark, data_root):
    held_out = (
        language_model_scores(spark, str(data_root / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out) > 0


def test_corpus_scores_use_trigram_context(spark, tmp_path):
    rows = [(2, "a x b"), (3, "c x d"), (1, "a x b"), (6, "a x d")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    seen, unseen = (
        language_model_scores(spark, str(tmp_path))
        .filter("held_out")
        .orderBy("doc_id")
        .collect()
    )
    assert (
        seen.base_score == pytest.approx(unseen.base_score)
        and seen.score > unseen.score + 0.01
    )


def test_handles_empty_training_set_and_empty_table(spark):
    scores = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False)
    ).collect()
    assert sorted(map(tuple, scores)) == [
        (1, True, 3, 0, 0, 0.0, 0.0),
        (2, True, 1, 0, 0, 0.0, 0.0),
    ]
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_varints_round_trip(values):
    assert (
        unpack_varints(pack_varints(np.array(values, np.int64))[0]).tolist() == values
    )


def test_lookup_shuffle_files_are_removed_after_scoring(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    # Use unique synthetic words so that the n-gram lookup requests are larger than the text.
    text = " ".join(f"w{i}" for i in range(20_000))
    docs_df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    files_before = list_shuffle_files()
    scores_df = score_documents(docs_df, F.lit(True))
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        < len(text) / 10
    )
    assert scores_df.first().n_known == 20_001
