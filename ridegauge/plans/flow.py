"""The scheduled retraining flow, from raw observations to a Production model version."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ridegauge.errors import JobError
from ridegauge.frames import project, create_dataframe
from ridegauge.ml.evaluation import evaluate
from ridegauge.ml.model import DemandModel
from ridegauge.ml.preprocessor import Preprocessor
from ridegauge.ml.search import best_trial, refit_settings, run_search
from ridegauge.ml.tracking import Run, record_run, run_rows
from ridegauge.operators import registry
from ridegauge.operators.splits import stable_split
from ridegauge.plans.validation import quarantine_rental_rows
from ridegauge.resumable import run_once
from ridegauge.schema import (
    CODE_COLUMNS,
    METRICS_FILE,
    MODEL_DIR_PARAM,
    MODEL_FILE,
    TARGET,
    WEATHER_COLUMNS,
)
from ridegauge.session import checkpoint, output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources import files
from ridegauge.sources.sinks import SnapshotTable, write_json_lines, write_table
from ridegauge.sources.tables import (
    SCHEMAS,
    empty_table,
    read_strict_rentals,
    require_tables,
    table_path,
)

log = logging.getLogger(__name__)

VALIDATION_ATTEMPTS = 2


@dataclass(frozen=True)
class _StageResult:
    """Output location, status and metrics of a completed stage."""

    folder: str
    n_rows: int
    status: str = "done"
    test_r2: float | None = None


def retraining_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    approve: bool = False,
    tune: bool = False,
) -> DataFrame:
    """Run the validate, preprocess, train, evaluate and register stages, and return one row per stage.

    Each stage writes to a folder named after a hash of its inputs and settings, and writes its completion
    marker last. A rerun with the same ``out_dir`` therefore skips completed stages and recomputes those
    whose inputs changed. With ``tune``, a hyperparameter search runs before training.

    Registration is skipped if the quality gate fails. Otherwise it writes ``decision``, and its status is 'done' only
    if the version was promoted to Production: 'refused' for a worse model, and 'awaiting_approval' without ``approve``.
    """
    out_dir = output_folder(spark, out_dir, "retraining_flow")
    results = {}

    def run_stage(
        name: str, stage_fn: Callable[[str], _StageResult], *inputs: object
    ) -> _StageResult:
        results[name] = _StageResult(
            **run_once(
                spark,
                f"{out_dir}/{name}",
                lambda folder: asdict(stage_fn(folder)),
                *inputs,
            )
        )
        return results[name]

    require_tables(spark, data_dir, "hourly_rentals")
    source_digest = files.listing_digest(spark, table_path(data_dir, "hourly_rentals"))
    validated = run_stage(
        "validate", partial(_validate, spark, data_dir), source_digest
    )
    prepared = run_stage(
        "preprocess",
        partial(_preprocess, spark, validated, settings),
        validated,
        settings.split,
        settings.features,
    )
    trained = run_stage(
        "train",
        partial(_train, spark, prepared, settings, tune),
        prepared,
        settings.trees,
        tune and settings.search,
    )
    evaluated = run_stage(
        "evaluate",
        partial(_evaluate, spark, prepared, trained, settings),
        trained,
        settings.gate,
    )
    if evaluated.status == "done":
        registry_table = SnapshotTable(spark, f"{out_dir}/registry")
        register_fn = partial(
            _register, registry_table, trained, evaluated, settings, approve
        )
        run_stage("register", register_fn, evaluated, settings.model_name, approve)
    else:
        results["register"] = _StageResult(out_dir, 0, "skipped")

    report_rows = [
        {"stage_no": stage_no, "stage": name, **asdict(result)}
        for stage_no, (name, result) in enumerate(results.items(), start=1)
    ]
    schema = "stage_no int, stage string, status string, n_rows bigint, test_r2 double"
    return create_dataframe(spark, report_rows, schema)


def approved_retraining_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run :func:`retraining_flow` with promotion pre-approved, for scheduled runs."""
    return retraining_flow(spark, data_dir, out_dir, settings, approve=True)


def _validate(spark: SparkSession, data_dir: str, folder: str) -> _StageResult:
    for attempt in range(1, VALIDATION_ATTEMPTS + 1):
        try:
            read_strict_rentals(spark, data_dir)
            quarantine_rental_rows(spark, data_dir, folder)
            break
        except (JobError, PySparkException, Py4JJavaError) as error:
            if attempt == VALIDATION_ATTEMPTS:
                raise
            log.warning("validation failed and is tried again: %s", error)
    return _StageResult(folder, spark.read.parquet(f"{folder}/clean").count())


def _preprocess(
    spark: SparkSession, clean: _StageResult, settings: Settings, folder: str
) -> _StageResult:
    rentals_df = spark.read.parquet(f"{clean.folder}/clean")
    rentals_df = project(
        rentals_df,
        "instant",
        *CODE_COLUMNS,
        *WEATHER_COLUMNS,
        **{TARGET: settings.features.target},
    )
    splits_df = write_table(
        stable_split(rentals_df, settings.split), f"{folder}/sets", "split"
    )
    preprocessor = Preprocessor.fit(
        splits_df.filter("split = 'train'"), settings.features
    )
    preprocessor.save(spark, f"{folder}/preprocessor")
    return _StageResult(folder, splits_df.filter("split != 'production'").count())


def _train(
    spark: SparkSession, sets: _StageResult, settings: Settings, tune: bool, folder: str
) -> _StageResult:
    preprocessor = Preprocessor.load(spark, f"{sets.folder}/preprocessor")
    train_df = _read_set(spark, sets, "train")
    tree_settings = settings.trees
    if tune:
        trials = run_search(train_df, settings.features, tree_settings, settings.search)
        tree_settings = refit_settings(best_trial(trials), settings.search)
        record_run(spark, folder, Run("search", asdict(tree_settings)), trials)
    files.write_document(spark, f"{folder}/params.json", asdict(tree_settings))
    DemandModel.fit_trees(train_df, preprocessor, tree_settings).save(
        spark, f"{folder}/model"
    )
    return _StageResult(folder, preprocessor.n_rows)


def _evaluate(
    spark: SparkSession,
    sets: _StageResult,
    trained: _StageResult,
    settings: Settings,
    folder: str,
) -> _StageResult:
    model = DemandModel.load(spark, f"{trained.folder}/model")
    result = evaluate(model, _read_set(spark, sets, "test"), settings.gate, folder)
    return _StageResult(
        folder,
        result.metrics["n"],
        "done" if result.passed else "failed",
        result.metrics["r2"],
    )


def _register(
    table: SnapshotTable,
    trained: _StageResult,
    tested: _StageResult,
    settings: Settings,
    approve: bool,
    folder: str,
) -> _StageResult:
    """Register the model. The run ID comes from the training folder, so re-registering reuses the same version."""
    spark, min_r2 = table.spark, settings.gate.min_r2
    run_id = trained.folder.rpartition("/")[2]
    params = files.read_document(spark, f"{trained.folder}/params.json")
    run = Run("retraining_flow", params, artifact_uri=trained.folder, run_id=run_id)
    run.params[MODEL_DIR_PARAM] = f"{trained.folder}/model"
    run.log_test(
        files.read_document(spark, f"{tested.folder}/{METRICS_FILE}")["test"],
        passed=True,
    )
    runs_df = write_table(run_rows(spark, [run]), table_path(folder, "tracking_runs"))
    experiment = {"experiment_id": run.experiment_id, "model_name": settings.model_name}
    artifact = {"run_id": run_id, "path": f"model/{MODEL_FILE}"}

    versions_df = table.read(empty_table(spark, "model_versions"))
    best_runs_df = registry.best_runs(
        runs_df, create_dataframe(spark, [experiment], SCHEMAS["experiments"])
    )
    artifacts_df = create_dataframe(spark, [artifact], SCHEMAS["run_artifacts"])
    registrations_df = checkpoint(
        registry.plan_registrations(best_runs_df, versions_df, artifacts_df, min_r2)
    )
    decisions_df = registry.decide_promotions(
        registrations_df, registry.production_versions(versions_df, runs_df), min_r2
    )
    decisions_df = write_json_lines(
        registry.with_notes(decisions_df), f"{folder}/decision"
    )
    decision = decisions_df.first()
    updated_df = registry.with_new_versions(versions_df, registrations_df)
    status = (
        "refused"
        if not decision.should_promote
        else "done" if approve else "awaiting_approval"
    )
    if status == "done":
        updated_df = registry.apply_promotions(
            updated_df, registry.plan_promotions(decisions_df)
        )
    else:
        log.warning(
            "version %s is not promoted: %s (%s)",
            decision.version,
            status,
            decision.compare_status,
        )
    return _StageResult(folder, table.write(updated_df).count(), status)


def _read_set(spark: SparkSession, sets: _StageResult, name: str) -> DataFrame:
    return spark.read.parquet(f"{sets.folder}/sets").filter(f"split = '{name}'")
