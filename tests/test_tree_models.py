"""Test jobs that fit tree ensembles. The ensembles are small, but must still pass the production quality gate."""

import json
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from ridegauge.ml.model import DemandModel
from ridegauge.ml.preprocessor import Preprocessor
from ridegauge.ml.trees import (
    fit_ensemble,
    ignored_settings,
    sampled_stages,
    training_vectors,
    with_feature_vector,
)
from ridegauge.plans import replay, retraining, scoring
from ridegauge.plans.runs import tuning_curves
from ridegauge.settings import DEFAULTS, Trees
from ridegauge.sources.tables import read_modelling_rows, read_train_set
from tests.brute_force import r2
from tests.support import (
    FAST_SETTINGS,
    FEATURE_RECORD,
    assert_same_rows,
    document,
    to_pandas,
    records,
    make_request,
    read_parquet_rows,
)


def test_sampled_stages():
    assert sampled_stages(200) == [*range(0, 200, 8), 199] and sampled_stages(3) == [
        0,
        1,
        2,
    ]


def test_boosting_respects_max_depth_and_stops_early_on_validation_set(spark, small):
    train_df = read_train_set(spark, small.dir, FAST_SETTINGS)
    tree_settings = Trees(
        max_iter=700, learning_rate=0.5, max_depth=8, max_leaf_nodes=31, tolerance=1e-4
    )
    vectors_df = training_vectors(
        train_df, Preprocessor.fit(train_df, FAST_SETTINGS.features), tree_settings
    )
    booster = fit_ensemble(vectors_df, tree_settings)
    n_validation = vectors_df.where("watched").count()
    assert booster.trees[0].depth == 8 and "max_leaf_nodes" in ignored_settings(
        tree_settings
    )
    assert booster.getNumTrees < 20 and n_validation == pytest.approx(
        vectors_df.count() / 10, rel=0.3
    )


def test_model_is_deterministic_across_core_counts(spark, small, out, monkeypatch):
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.sql.shuffle.partitions=1 pyspark-shell"
    )
    forest_params = {"model_type": "forest", "max_iter": 4}
    command = [
        sys.executable,
        "-m",
        "ridegauge",
        "score_production_year",
        "--master",
        "local[1]",
        "--save",
        out,
    ]
    override_args = (
        f"--set=trees.{name}={json.dumps(value)}"
        for name, value in forest_params.items()
    )
    with subprocess.Popen(
        [*command, "--data-dir", small.dir, *override_args],
        cwd=Path(__file__).parents[1],
    ) as single_core_process:
        multi_core_rows = records(
            scoring.score_production_year(
                spark, small.dir, settings=DEFAULTS.updated(trees=forest_params)
            )
        )
        assert single_core_process.wait(600) == 0
    assert_same_rows(read_parquet_rows(out), multi_core_rows)


@pytest.mark.parametrize(
    "trees",
    [FAST_SETTINGS.forest, FAST_SETTINGS.boosting],
    ids=lambda trees: trees.model_type,
)
def test_ensemble_members_match_tree_predictions(spark, small, out, trees):
    df = read_modelling_rows(spark, small.dir, FAST_SETTINGS)
    model = DemandModel.fit(df.where("yr = 0"), FAST_SETTINGS.features, trees)
    test_df = df.where("yr = 1")
    model.save(spark, out)
    scored_df = DemandModel.load(spark, out).predict_with_confidence(
        model.predict(test_df, "direct")
    )
    for row in with_feature_vector(scored_df, model.preprocessor).take(10):
        outputs = np.array(
            [tree.predict(row.features) for tree in model.regressor.trees]
        )
        members = (
            outputs
            if trees.model_type == "forest"
            else np.cumsum(outputs * model.regressor.treeWeights)
        )
        assert row.members == pytest.approx(
            members
        ) and row.prediction == pytest.approx(row.direct)
        assert row.confidence == pytest.approx(
            1 / (1 + members.std() / (abs(row.direct) + 1e-9))
        )


def test_refitted_model_scores_production_and_scenarios(spark, small, tables, out):
    scoring.score_production_year(
        spark,
        small.dir,
        out,
        FAST_SETTINGS.updated(trees={"max_iter": 1, "max_depth": 1}),
    )
    scored = to_pandas(
        scoring.score_production_year(spark, small.dir, out, FAST_SETTINGS)
    )
    clean = small.clean()
    assert (
        len(scored) == (clean.yr == 1).sum()
        and r2(scored.target, scored.prediction) >= 0.6
    )

    base_row = records(scored)[0]
    record = {name: base_row[name] for name in FEATURE_RECORD}
    requests = [
        make_request(name, record, f"/api/scenario/{name}")
        for name in ("hourly", "hourly", "weather")
    ]
    tables.add(
        "predict_requests",
        [
            *requests,
            make_request("plain", record),
            make_request("bad", {}, "/api/scenario/hourly"),
        ],
    )
    curves = to_pandas(
        scoring.scenario_curves(spark, tables.dir, model_dir=f"{out}/model")
    )
    assert curves.groupby("field").value.apply(sorted).to_dict() == {
        "hr": [*range(24)],
        "weathersit": [1, 2, 3, 4],
    }
    assert curves.prediction[curves.is_base].tolist() == [base_row["prediction"]] * 2
    assert (curves.base_prediction == base_row["prediction"]).all()
    hourly_predictions = curves.query("field == 'hr'").set_index("value").prediction
    assert (
        hourly_predictions.corr(clean.query("yr == 0").groupby("hr").cnt.mean()) > 0.6
    )


def test_retrained_model_is_saved_only_if_it_should_be_promoted(spark, small, out):
    strict_settings = FAST_SETTINGS.updated(gate={"min_r2": 0.999})
    assert (
        not retraining.retrain_after_drift(spark, small.dir, out, strict_settings)
        .first()
        .should_promote
    )
    assert not Path(f"{out}/model").exists()

    holdout = to_pandas(
        retraining.retrain_after_drift(spark, small.dir, out, FAST_SETTINGS)
    )
    assert (
        sorted(holdout.instant)
        == small.clean().query("yr == 1 and u < 0.28").instant.tolist()
    )
    assert holdout.old_r2[0] == pytest.approx(r2(holdout.cnt, holdout.old_prediction))
    assert holdout.new_r2[0] == pytest.approx(r2(holdout.cnt, holdout.new_prediction))
    assert holdout.should_promote.all() and DemandModel.is_saved(spark, f"{out}/model")
    assert (
        len(
            {
                (group["model"], group["field"])
                for group in read_parquet_rows(f"{out}/subgroups")
            }
        )
        == 2 * 4
    )


def test_replay_retrains_after_two_consecutive_alerts(spark, small, tables, out):
    first_year = small.clean().query("yr == 0")
    drift_mask = first_year.mnth > 4
    second_year = first_year.assign(
        yr=1,
        instant=first_year.instant + 10**6,
        cnt=first_year.cnt.mask(drift_mask, first_year.cnt * 2),
        hum=first_year.hum.mask(drift_mask, first_year.hum / 10),
        windspeed=first_year.windspeed.mask(drift_mask, 1.0),
        atemp=first_year.atemp.mask(drift_mask, first_year.atemp * 0.8),
    )
    tables.add("hourly_rentals", records(pd.concat([first_year, second_year])))
    history = to_pandas(
        replay.drift_retraining_loop(spark, tables.dir, out, FAST_SETTINGS)
    ).sort_values("first_month")

    assert history.alert.tolist()[:4] == [False, False, True, True]
    assert (
        history.retrained.tolist()[:5]
        == history.promoted.tolist()[:5]
        == [False, False, False, True, False]
    )
    assert history.model_version.tolist() == [1, 1, 1, 1, 2, 2]
    production_model = DemandModel.load(
        spark, document(f"{out}/production.json")["model_dir"]
    )
    assert production_model.version == str(1 + history.promoted.sum())


def test_replay_without_drift_never_alerts(spark, small, tables, out):
    first_year = small.clean().query("yr == 0")
    second_year = first_year.assign(yr=1, instant=first_year.instant + 10**6)
    second_year.loc[second_year.query("mnth == 3").index[0], "season"] = 3
    tables.add("hourly_rentals", records(pd.concat([first_year, second_year])))
    history = to_pandas(
        replay.drift_retraining_loop(spark, tables.dir, out, FAST_SETTINGS)
    )
    assert history.drift_share.tolist() == [0] * 6 and not history.retrained.any()
