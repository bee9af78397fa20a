"""Reports on experiment tracking runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.frames import (
    with_columns,
    first_per_group,
    project,
    aggregate_by,
    top_n_per_group,
)
from ridegauge.functions.literals import double
from ridegauge.functions.text import first_non_empty, full_match, trim_whitespace
from ridegauge.functions.times import iso_seconds
from ridegauge.ml.tracking import TRIAL_PREFIX
from ridegauge.operators.ordered import (
    with_running_aggregates,
    number_rows,
    with_range_slice,
)
from ridegauge.operators.runs import metric, with_eligibility
from ridegauge.session import output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.sinks import write_csv
from ridegauge.sources.tables import read_table

LATEST_RUNS = 10


def best_run_per_experiment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select each experiment's best run eligible for registration, and count the runs that pass each filter.

    Runs are ranked by highest test R2, then lowest RMSE, then lowest run_id.
    """
    is_eligible = f"eligible AND test_r2 >= {double(settings.gate.min_r2)}"
    runs = project(
        with_eligibility(read_table(spark, data_dir, "tracking_runs")),
        "experiment_id",
        "evaluated",
        entry=f"IF({is_eligible}, struct(-test_r2 AS loss, test_rmse, run_id, test_r2), NULL)",
    )
    count_exprs = {
        "n_runs": "count(*)",
        "n_candidates": "count_if(evaluated)",
        "n_eligible": "count(entry)",
    }
    run_summary = aggregate_by(
        runs, ["experiment_id"], **count_exprs, best="min(entry)"
    )
    experiments = read_table(spark, data_dir, "experiments").join(
        run_summary, "experiment_id", "left"
    )
    return experiments.selectExpr(
        "experiment_id",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        "best.run_id",
        "best.test_r2",
        "best.test_rmse",
    )


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each experiment's ten latest runs with their duration and test metrics."""
    runs = project(
        read_table(spark, data_dir, "tracking_runs"),
        "experiment_id",
        "run_id",
        "status",
        started_at="timestamp_millis(start_time)",
        duration_ms="nullif(end_time, 0) - start_time",
        **{name: metric(f"test_{name}") for name in ("rmse", "mae", "r2")},
    )
    latest = top_n_per_group(
        runs, ["experiment_id"], "started_at DESC, run_id", LATEST_RUNS, "recency"
    )
    return latest.select("experiment_id", "recency", *runs.columns[1:])


def latest_drift_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run of each drift experiment; its missing flag or metrics default to false or 0."""
    runs = project(
        read_table(spark, data_dir, "tracking_runs"),
        "experiment_id",
        "start_time",
        "run_id",
        dataset_drift="lower(tags['dataset_drift']) <=> 'true'",
        drifted_features=f"coalesce(try_cast({metric('drifted_features')} AS bigint), 0)",
        total_features=f"coalesce(try_cast({metric('total_features')} AS bigint), 0)",
        share_drifted=f"coalesce({metric('share_drifted')}, 0D)",
        generated_at="tags['generated_at']",
    )
    latest = with_columns(
        first_per_group(runs, ["experiment_id"], "start_time DESC, run_id"),
        generated_at=first_non_empty("generated_at", iso_seconds("start_time")),
    )
    experiments = read_table(spark, data_dir, "experiments").filter("purpose = 'drift'")
    return experiments.join(latest, "experiment_id", "left").selectExpr(
        "experiment_id", "run_id IS NOT NULL AS available", *runs.columns[2:]
    )


def tuning_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each hyperparameter search's RMSE by trial, with its running minimum, and write ``curves`` as CSV."""
    out_dir = output_folder(spark, out_dir, "tuning_curves")
    is_trial = full_match("run_name", f"{TRIAL_PREFIX}[0-9]{{1,9}}")
    trials = project(
        read_table(spark, data_dir, "tracking_runs").filter(
            f"parent_run_id IS NOT NULL AND {is_trial}"
        ),
        "run_id",
        "parent_run_id",
        "start_time",
        trial=f"try_cast(substr(run_name, {len(TRIAL_PREFIX) + 1}) AS int)",
        cv_rmse=metric("cv_rmse"),
    ).filter("cv_rmse IS NOT NULL")
    sort_keys = ("trial", "start_time", "run_id")
    running_best = with_running_aggregates(
        with_range_slice(trials, "parent_run_id", *sort_keys),
        ["parent_run_id"],
        "range_row",
        "range_slice",
        best=("min", "cv_rmse"),
        winner=("min", "struct(cv_rmse, range_row)"),
    )
    columns = ("run_id", "parent_run_id", "trial", "cv_rmse", "best_so_far")
    curves = project(
        running_best, *columns, is_best="range_row = winner_overall.range_row"
    )
    write_csv(curves, f"{out_dir}/curves")
    return curves


def runs_per_author(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank authors by run count, ignoring case and surrounding whitespace; write ``ranking`` as CSV."""
    out_dir = output_folder(spark, out_dir, "runs_per_author")
    trimmed_author = trim_whitespace("tags['author']")
    runs = with_columns(
        read_table(spark, data_dir, "tracking_runs"),
        author=first_non_empty(f"lower({trimmed_author})", "'unknown'"),
    )
    authors = aggregate_by(
        runs,
        ["author"],
        n_runs="count(*)",
        n_experiments="count(DISTINCT experiment_id)",
    )
    ranking = number_rows(authors, F.desc("n_runs"), "author").withColumnRenamed(
        "position", "author_rank"
    )
    write_csv(ranking, f"{out_dir}/ranking")
    return ranking
