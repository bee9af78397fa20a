"""Tests comparing boosters trained in shared data passes with individual MLlib fits. All data is synthetic."""

from dataclasses import replace
from functools import partial

import pytest

from ridegauge.frames import project
from ridegauge.ml import joint_boosting
from ridegauge.ml.model import DemandModel
from ridegauge.ml.preprocessor import Preprocessor
from ridegauge.ml.trees import BINS, fit_ensemble, training_vectors, with_feature_vector
from ridegauge.session import cached, run_concurrently
from ridegauge.settings import Features, Trees
from tests.support import FEATURE_RECORD

FEATURES = Features(k=4, cyclic=False)


@pytest.fixture(scope="module")
def rows(spark):
    hour = "int(pmod(xxhash64(id, 1), 24))"
    temp_level = "pmod(xxhash64(id), 20)"
    count_expr = (
        f"bigint(900 * {hour} + 30 * {temp_level} * {hour} + pmod(hash(id), 9000))"
    )
    columns = {
        name: f"double({value})" if isinstance(value, float) else str(value)
        for name, value in FEATURE_RECORD.items()
    }
    columns |= {
        "instant": "id",
        "hr": hour,
        "temp": f"{temp_level} / 20",
        "cnt": count_expr,
    }
    with cached(project(spark.range(20_000, numPartitions=2), **columns)) as df:
        yield df


def test_joint_loss_curves_match_individual_fits(spark, rows, monkeypatch):
    monkeypatch.setattr(joint_boosting, "CHECKPOINT_STAGES", 2)
    monkeypatch.setattr(joint_boosting, "MAX_COLLECTED_SUMS", 100)
    early_stop = Trees(max_iter=20, learning_rate=0.12, max_depth=2, tolerance=0.02)
    shallow = (
        early_stop,
        replace(early_stop, max_iter=2, min_samples_leaf=3000),
        replace(early_stop, learning_rate=0.45),
    )
    deep = (
        replace(early_stop, max_iter=1, max_depth=None),
        replace(early_stop, max_depth=None, min_samples_leaf=9000),
    )
    train_df = rows.filter("instant % 4 > 0")
    preprocessor = Preprocessor.fit(train_df, FEATURES).binned(train_df, BINS)
    vectors_df = training_vectors(train_df, preprocessor, early_stop)
    holdout_df = project(
        with_feature_vector(rows.filter("instant % 4 = 0"), preprocessor),
        "features",
        "cnt",
        weight="1D",
    )

    def compute_mllib_curve(params: Trees) -> list[float]:
        return list(
            fit_ensemble(vectors_df, params).evaluateEachIteration(
                holdout_df, "squared"
            )
        )

    trainer = joint_boosting.JointBoosting(
        vectors_df, holdout_df, FEATURES.k, partitions=3
    )
    curves = trainer.curves(shallow) | trainer.curves(deep)
    assert 4 < len(curves[early_stop]) < 20
    for params, expected in zip(
        curves,
        run_concurrently(
            spark, *(partial(compute_mllib_curve, params) for params in curves)
        ),
    ):
        assert curves[params] == pytest.approx(expected, rel=1e-9)


def test_mixed_depth_loss_curves_match_individual_fits_for_narrow_and_wide_levels(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(joint_boosting, "MAX_KEPT_FORKS", 4)
    monkeypatch.setattr(joint_boosting, "MAX_COLLECTED_SUMS", 60)
    base_params = Trees(max_iter=9, learning_rate=0.3, max_depth=2, tolerance=0.05)
    param_sets = (
        base_params,
        replace(base_params, max_depth=5, max_iter=2),
        replace(base_params, max_depth=None, max_iter=1),
    )
    train_df = rows.filter("instant % 4 > 0")
    preprocessor = Preprocessor.fit(train_df, FEATURES).binned(train_df, BINS)
    vectors_df = training_vectors(train_df, preprocessor, base_params)
    holdout_df = project(
        with_feature_vector(rows.filter("instant % 4 = 0"), preprocessor),
        "features",
        "cnt",
        weight="1D",
    )

    curves = joint_boosting.JointBoosting(
        vectors_df, holdout_df, FEATURES.k, partitions=3
    ).curves(param_sets)
    boosters = run_concurrently(
        spark, *(partial(fit_ensemble, vectors_df, params) for params in param_sets)
    )
    assert (
        boosters[0].getNumTrees < base_params.max_iter
        and boosters[2].trees[0].depth > 8
    )
    for params, booster in zip(param_sets, boosters):
        assert curves[params] == pytest.approx(
            list(booster.evaluateEachIteration(holdout_df, "squared")), rel=1e-9
        )


def test_large_booster_is_trained_on_blocks_and_matches_mllib(
    spark, rows, out, monkeypatch
):
    params = Trees(max_iter=6, learning_rate=0.2, max_depth=3, min_samples_leaf=900)
    train_df = rows.filter("instant % 4 > 0")
    preprocessor = Preprocessor.fit(train_df, FEATURES).binned(train_df, BINS)
    expected = DemandModel.fit_trees(train_df, preprocessor, params)

    monkeypatch.setattr("ridegauge.ml.long_boosting.MAX_SHORT_LEVELS", 17)
    monkeypatch.setattr(
        "ridegauge.ml.model.fit_ensemble",
        lambda *_: pytest.fail("went through all cells by level"),
    )
    DemandModel.fit_trees(train_df, preprocessor, params).save(spark, out)
    loaded = DemandModel.load(spark, out)
    scored_df = loaded.predict_with_confidence(
        loaded.predict(expected.predict(rows, "expected"), "direct")
    )
    assert (
        scored_df.filter(
            "abs(direct - expected) < 1e-7 AND abs(prediction - expected) < 1e-7"
        ).count()
        == 20_000
    )
    booster = loaded.regressor
    mllib_booster = expected.regressor
    assert (booster.treeWeights, booster.totalNumNodes) == (
        mllib_booster.treeWeights,
        mllib_booster.totalNumNodes,
    )
