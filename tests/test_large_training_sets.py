"""Tests for training sets large enough to be aggregated into weighted rows (cells). All data is synthetic."""

from dataclasses import replace

import numpy as np
import pytest

from ridegauge.frames import project
from ridegauge.ml import preprocessor as preprocessing
from ridegauge.ml.model import DemandModel
from ridegauge.ml.preprocessor import Preprocessor
from ridegauge.ml.trees import (
    BINS,
    fit_ensemble,
    get_tree_preprocessor,
    training_vectors,
    with_feature_vector,
)
from ridegauge.session import cached
from ridegauge.settings import DEFAULTS, Trees
from tests.brute_force import r2
from tests.support import FEATURE_RECORD

N_ROWS = 260_000


@pytest.fixture(scope="module")
def train(spark):
    hour = "int(id % 24)"
    temp_level = "pmod(xxhash64(id), 5000)"
    count_expr = f"bigint(10 * {hour} + {temp_level} / 20 + pmod(hash(id), 50))"
    columns = {
        name: f"double({value})" if isinstance(value, float) else str(value)
        for name, value in FEATURE_RECORD.items()
    }
    columns |= {
        "instant": "id",
        "hr": hour,
        "temp": f"{temp_level} / 5000",
        "cnt": count_expr,
    }
    with cached(project(spark.range(N_ROWS, numPartitions=2), **columns)) as df:
        yield df


@pytest.fixture(scope="module")
def binned(train) -> Preprocessor:
    return get_tree_preprocessor(
        train, Preprocessor.fit(train, replace(DEFAULTS.features, k=4, cyclic=False))
    )


@pytest.mark.parametrize("tolerance", [None, 0.3])
def test_boosting_on_aggregated_rows_matches_unaggregated_fit(train, binned, tolerance):
    params = Trees(
        max_iter=5 if tolerance else 2,
        max_depth=4,
        min_samples_leaf=15_000,
        tolerance=tolerance,
    )
    cells_df = training_vectors(train, binned, params)
    n_cells, total_weight = cells_df.selectExpr("count(*)", "sum(weight)").first()
    assert n_cells == 24 * BINS * (3 if tolerance else 1) and total_weight == N_ROWS

    is_validation = f"md5(concat('42:watched:', instant)) < '1{'9' * 30}a'"
    vectors_df = project(
        with_feature_vector(train, binned), "features", "cnt", watched=is_validation
    )
    cell_model = fit_ensemble(cells_df, params)
    row_model = fit_ensemble(vectors_df, params)
    scored_df = row_model.transform(
        cell_model.transform(cells_df).withColumnRenamed("prediction", "merged")
    )
    assert cell_model.getNumTrees == row_model.getNumTrees < 5
    assert scored_df.selectExpr("max(abs(merged - prediction))").first()[0] < 1e-8


def test_forest_fit_on_aggregated_rows_predicts_with_positive_spread(train, binned):
    model = DemandModel.fit_trees(
        train, replace(binned, edges=None), replace(DEFAULTS.forest, max_iter=10)
    )
    scored_pdf = (
        model.predict_with_confidence(train.where("instant < 500"))
        .toArrow()
        .to_pandas()
    )
    assert {name: len(edges) for name, edges in model.preprocessor.edges.items()} == {
        "num__hr": 23,
        "num__temp": 31,
    }
    assert (
        r2(scored_pdf.cnt, scored_pdf.prediction) > 0.7
        and (scored_pdf.spread > 0).all()
    )


def test_feature_covariance_is_computed_without_covar_pop(
    train, binned, monkeypatch, capsys
):
    original_collect = preprocessing.collect_cells
    monkeypatch.setattr(
        preprocessing, "collect_cells", lambda df: df.explain() or original_collect(df)
    )
    names = ["num__hr", "num__temp", "cnt"]
    expected = train.select("hr", "temp", "cnt").toArrow().to_pandas().cov(ddof=0)
    assert np.allclose(
        binned.moments(train).covariance.loc[names, names], expected, rtol=1e-9, atol=0
    )
    assert "covar_pop" not in capsys.readouterr().out


def test_training_partitions_scale_with_row_count(train, binned):
    vectors_df = training_vectors(train, replace(binned, edges=None), Trees())
    assert vectors_df.rdd.getNumPartitions() == 3 and vectors_df.count() == N_ROWS


def test_save_and_load_preserves_binning(spark, train, binned, out):
    model = DemandModel.fit_trees(train, binned, Trees(max_iter=1))
    model.save(spark, out)
    unseen_df = train.where("instant < 500").withColumn("temp", train.temp * 3 - 1)
    scored_df = DemandModel.load(spark, out).predict(model.predict(unseen_df, "fitted"))
    assert (
        scored_df.columns == [*train.columns, "fitted", "prediction"]
        and model.preprocessor.edges
    )
    assert scored_df.where("fitted = prediction").count() == 500
