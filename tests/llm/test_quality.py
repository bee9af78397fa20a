import math
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from pyspark.sql import functions as F

from ridegauge.llm import quality
from ridegauge.llm.corpus import read_corpus
from ridegauge.llm.isolation import fit_isolation_forest
from ridegauge.llm.quality import (
    calibrate_threshold,
    drop_low_quality,
    fit_quality_model,
    classify_quality,
    with_rule_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SMALL_BATCHES,
    to_sorted_tuples,
    documents,
    prose,
    with_clashing_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ROWS = [
    (1, "a b c d e x a b c d e y z"),
    (2, "a a a a a a"),
    (3, "b c d e"),
    (4, "x a b c d"),
    (5, "same line\n \nsame line\n \nSame line\nsame line\n#*$%&|<>!"),
    (6, f"a b c d e {prose(6, 40)} a b c d e"),
    (7, f"a b c d e {prose(6, 39)} a b c d e"),
    *EDGE_CASE_ROWS,
]


def compute_quality_stats(doc_id, text) -> tuple:
    data = (text or "").encode()
    words = data.split()
    nonblank_lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_chars, n_symbols = len(b"".join(words).decode()), sum(
        map(data.count, b"#*$%&|<>")
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        n_repeat_words,
        failed,
    )


@settings(database=None, deadline=None)
@given(SMALL_BATCHES)
def test_statistics_are_independent_within_a_batch(texts):
    actual = quality._compute_statistics(pa.array(["cut off", *texts])[1:]).to_pylist()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in actual] == [
        compute_quality_stats(0, text)[1:-1] for text in texts
    ]


def test_statistics_match_brute_force(spark):
    columns = ("doc_id", *COUNT_COLUMNS, "base_failed")
    assert to_sorted_tuples(
        with_rule_statistics(documents(spark, ROWS)).select(*columns).collect()
    ) == to_sorted_tuples(compute_quality_stats(*row) for row in ROWS)


def test_isolation_forest_detects_outlier_in_constant_feature():
    points = np.random.default_rng(0).uniform(0.4, 0.5, (500, 4)) * [1, 1, 1, 0]
    forest = fit_isolation_forest(points, 100, 256, seed=1)
    assert (
        forest.scores(np.array([[0.45, 0.45, 0.45, 0.6]]))[0]
        > forest.scores(points).max() + 0.1
    )


def test_threshold_is_midpoint_between_classes():
    high_quality_hist = np.eye(1001)[300]
    low_quality_hist = np.eye(1001)[500]
    assert calibrate_threshold(low_quality_hist, high_quality_hist) == 0.401
    assert (
        calibrate_threshold(high_quality_hist, low_quality_hist)
        == calibrate_threshold(0 * low_quality_hist, high_quality_hist)
        == math.inf
    )


def test_accuracy_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    statistics = with_rule_statistics(read_corpus(spark, data_dir, "documents"))
    labels = read_corpus(spark, data_dir, "labels")
    model = fit_quality_model(statistics, labels.filter("doc_id % 2 = 0"))
    classified_df = (
        classify_quality(statistics, model)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    pass_rates = dict(
        classified_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.05


def test_falls_back_to_base_rules_without_usable_labels(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    labels = spark.sql(
        "SELECT * FROM VALUES (6, 1), (6, 0), (NULL, 0), (906, NULL) AS t(doc_id, quality)"
    )
    filtered_df = drop_low_quality(
        docs, fit_quality_model(with_rule_statistics(docs), labels)
    )
    assert filtered_df.columns == docs.columns
    expected = [
        (doc_id, "kept")
        for doc_id, text in ROWS
        if not compute_quality_stats(doc_id, text)[-1]
    ]
    assert to_sorted_tuples(
        filtered_df.select("doc_id", "kept").collect()
    ) == to_sorted_tuples(expected)
    empty_df = documents(spark, [])
    assert (
        drop_low_quality(
            empty_df, fit_quality_model(with_rule_statistics(empty_df), labels)
        ).collect()
        == []
    )
