"""Table-based model registry: run-to-version linking, registration, promotion decisions and stage transitions.

Each transformation processes all models at once.
"""

from pyspark.sql import DataFrame

from ridegauge.frames import (
    with_columns,
    first_per_group,
    join_summary,
    project,
    aggregate_by,
    top_n_per_group,
)
from ridegauge.functions.literals import double, sql_string_list, sql_map, quoted
from ridegauge.functions.numbers import number
from ridegauge.functions.text import (
    all_matching_labels,
    first_matching_label,
    first_non_empty,
    full_match,
    trim_whitespace,
)
from ridegauge.functions.times import iso_seconds
from ridegauge.operators.runs import BEST_FIRST, merged_tags, metric, with_eligibility

PRODUCTION = "Production"
COMPARED_METRICS = ("test_r2", "test_rmse")
PROMOTING_STATUSES = (
    "no_current_production",
    "candidate_improves_r2",
    "candidate_ties_r2_and_improves_rmse",
)

IS_PRODUCTION = f"current_stage = '{PRODUCTION}'"
_NOW = "unix_millis(current_timestamp())"
_VERSION_NUMBER = (
    f"coalesce(IF({full_match(trim_whitespace('version'), '[+-]?[0-9]+')}, "
    f"try_cast({trim_whitespace('version')} AS decimal(37, 0)), NULL), 0)"
)


def model_runs(runs_df: DataFrame, experiments_df: DataFrame) -> DataFrame:
    """Return the evaluated runs of experiments linked to a model, with the ``model_name``."""
    evaluated_df = with_eligibility(runs_df).filter("evaluated")
    return evaluated_df.join(_model_experiments(experiments_df), "experiment_id")


def best_runs(runs_df: DataFrame, experiments_df: DataFrame) -> DataFrame:
    """Return each model's best eligible run. Runs are reduced to the best per experiment before the join."""
    experiment_best_df = first_per_group(
        with_eligibility(runs_df).filter("eligible"), ["experiment_id"], BEST_FIRST
    )
    best_runs_df = first_per_group(
        experiment_best_df.join(_model_experiments(experiments_df), "experiment_id"),
        ["model_name"],
        BEST_FIRST,
    )
    return best_runs_df.select(
        "model_name", "run_id", *COMPARED_METRICS, "metrics", "params"
    )


def versions_per_run(versions_df: DataFrame) -> DataFrame:
    """Return ``n_versions`` and the lexicographically smallest ``first_version`` for each model and run.

    A version can reference a run in four fields. Exploding the run IDs first allows an equi-join
    instead of a join with OR conditions.
    """
    source_run_id = (
        r"IF(source LIKE 'runs:/%/model', substr(source, 7, length(source) - 12), NULL)"
    )
    run_ids = f"array(run_id, tags['run_id'], tags['source_run_id'], {source_run_id})"
    links_df = project(
        versions_df,
        "model_name",
        "version",
        run_id=f"explode(array_distinct(array_compact({run_ids})))",
    )
    return aggregate_by(
        links_df,
        ["model_name", "run_id"],
        n_versions="count(*)",
        first_version="min(version)",
    )


def latest_versions(versions_df: DataFrame, limit: int) -> DataFrame:
    """Return each model's highest-numbered versions, ranked by ``recency``, with test metrics from their tags."""
    latest_df = top_n_per_group(
        versions_df,
        ["model_name"],
        f"{_VERSION_NUMBER} DESC, version DESC",
        limit,
        "recency",
    )
    return with_columns(
        latest_df, **{name: _tagged_metric(name) for name in COMPARED_METRICS}
    )


def production_versions(versions_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each model's version counts, highest Production version and that version's test metrics.

    Metrics come from the version's tags. If any is missing, the run's logged metrics take precedence.
    """
    tagged_metrics = ", ".join(
        f"{_tagged_metric(name)} AS {name}" for name in COMPARED_METRICS
    )
    version_struct = (
        f"struct({_VERSION_NUMBER} AS number, version, run_id, {tagged_metrics})"
    )
    models_df = aggregate_by(
        project(
            versions_df,
            "model_name",
            serving=f"IF({IS_PRODUCTION}, {version_struct}, NULL)",
        ),
        ["model_name"],
        n_versions="count(*)",
        n_production="count(serving)",
        serving="max(serving)",
    ).select("model_name", "n_versions", "n_production", "serving.*")
    run_metrics_df = project(
        runs_df,
        "run_id",
        **{f"logged_{name}": metric(name) for name in COMPARED_METRICS},
    )
    has_all_metrics = " AND ".join(f"{name} IS NOT NULL" for name in COMPARED_METRICS)
    return project(
        models_df.join(run_metrics_df, "run_id", "left"),
        "model_name",
        "n_versions",
        "n_production",
        "version",
        "run_id",
        **{
            name: f"IF({has_all_metrics}, {name}, coalesce(logged_{name}, {name}))"
            for name in COMPARED_METRICS
        },
    )


def plan_registrations(
    best_runs_df: DataFrame,
    versions_df: DataFrame,
    artifacts_df: DataFrame,
    min_r2: float,
) -> DataFrame:
    """Return the best runs that meet ``min_r2``, with their registration ``action`` and ``version``."""
    model_files_df = artifacts_df.filter("startswith(path, 'model/')")
    candidates_df = (
        best_runs_df.filter(f"test_r2 >= {double(min_r2)}")
        .join(
            aggregate_by(versions_df, ["model_name"], top=f"max({_VERSION_NUMBER})"),
            "model_name",
            "left",
        )
        .join(versions_per_run(versions_df), ["model_name", "run_id"], "left")
        .join(
            aggregate_by(model_files_df, ["run_id"], n_model_files="count(*)"),
            "run_id",
            "left",
        )
    )
    actions = {"reused": "n_versions > 0", "created": "n_model_files > 0"}
    return project(
        candidates_df,
        *best_runs_df.columns,
        action=first_matching_label(actions, "artifact_missing"),
        version="coalesce(first_version, IF(n_model_files > 0, string(coalesce(top, 0) + 1), NULL))",
    )


def with_new_versions(versions_df: DataFrame, registrations_df: DataFrame) -> DataFrame:
    """Append newly registered versions, flagged ``created`` and tagged with their run's metadata."""
    base_tags = {
        "source_run_id": "run_id",
        **{name: f"string({name})" for name in ("run_id", *COMPARED_METRICS)},
    }
    prefixed_tags = ", ".join(
        f"transform_keys(coalesce({map_expr}, map()), (key, value) -> concat('{prefix}.', key))"
        for prefix, map_expr in (
            ("metric", "CAST(metrics AS map<string,string>)"),
            ("param", "params"),
        )
    )
    new_versions_df = project(
        registrations_df.filter("action = 'created'"),
        "model_name",
        "version",
        "run_id",
        source="concat('runs:/', run_id, '/model')",
        current_stage="'None'",
        creation_time=_NOW,
        tags=f"map_concat({sql_map(base_tags)}, {prefixed_tags})",
        created="true",
    )
    return with_columns(versions_df, created="false").unionByName(new_versions_df)


def decide_promotions(
    best_runs_df: DataFrame, production_df: DataFrame, min_r2: float
) -> DataFrame:
    """Decide whether to promote each model's best run by comparing it with :func:`production_versions`."""
    production_metrics_df = project(
        production_df,
        "model_name",
        production_version="version",
        production_r2="test_r2",
        production_rmse="test_rmse",
    )
    statuses = {
        "below_min_test_r2": f"test_r2 < {double(min_r2)}",
        "no_current_production": "production_version IS NULL",
        "current_production_metrics_unknown": "production_r2 IS NULL OR production_rmse IS NULL",
        "candidate_improves_r2": "test_r2 > production_r2",
        "candidate_degrades_r2": "test_r2 < production_r2",
        "candidate_ties_r2_and_improves_rmse": "test_rmse <= production_rmse",
    }
    comparison_df = with_columns(
        best_runs_df.join(production_metrics_df, "model_name", "left"),
        compare_status=first_matching_label(
            statuses, "candidate_ties_r2_but_degrades_rmse"
        ),
    )
    return with_columns(
        comparison_df,
        should_promote=f"compare_status IN ({sql_string_list(PROMOTING_STATUSES)})",
    )


def with_notes(decisions_df: DataFrame) -> DataFrame:
    """Add ``safety_notes`` and ``risk_notes`` for the approver of each promotion decision."""
    safety_conditions = {
        "The candidate clears the R2 gate.": "compare_status != 'below_min_test_r2'",
        "The candidate explains more variance than Production.": "test_r2 > production_r2",
        "The candidate's RMSE is no higher than Production's.": "test_rmse <= production_rmse",
        "No stage changes without explicit approval.": "true",
    }
    risk_conditions = {
        "The candidate misses the R2 gate.": "compare_status = 'below_min_test_r2'",
        "There is no Production version to fall back to.": "production_version IS NULL",
        "Production lacks a test metric, so the two cannot be compared.": (
            "production_version IS NOT NULL AND production_r2 + production_rmse IS NULL"
        ),
        "The candidate explains less variance than Production.": "test_r2 < production_r2",
        "The candidate's RMSE is higher than Production's.": "test_rmse > production_rmse",
    }
    return with_columns(
        decisions_df,
        safety_notes=all_matching_labels(safety_conditions),
        risk_notes=all_matching_labels(risk_conditions),
    )


def plan_promotions(decisions_df: DataFrame) -> DataFrame:
    """Return the ``promoted_version`` and ``audit`` tags for each registered candidate that should be promoted."""
    audit_tags = {
        "decision_timestamp_utc": iso_seconds(_NOW),
        "approved": "true",
        "approval_mode": "'explicit_cli_yes'",
        "should_promote": "should_promote",
        "compare_status": "compare_status",
        "previous_production_version": "coalesce(production_version, '')",
        "candidate.test_r2": "test_r2",
        "candidate.test_rmse": "test_rmse",
        "production.test_r2": "production_r2",
        "production.test_rmse": "production_rmse",
    }
    return project(
        decisions_df.filter("should_promote AND version IS NOT NULL"),
        "model_name",
        promoted_version="version",
        audit=sql_map(
            {f"promotion.{key}": f"string({expr})" for key, expr in audit_tags.items()}
        ),
    )


def apply_promotions(versions_df: DataFrame, approved_df: DataFrame) -> DataFrame:
    """Move approved versions to Production, archive the versions they replace, and add a ``promoted`` flag.

    Re-promoting the current Production version preserves its audit tags, which identify the rollback version.
    """
    is_repromotion = "audit['promotion.previous_production_version'] = version AND tags['promotion.approved'] <=> 'true'"
    flagged_df = with_columns(
        join_summary(versions_df, approved_df, ["model_name"]),
        promoted="version <=> promoted_version",
    )
    transitions = {
        PRODUCTION: "promoted",
        "Archived": f"promoted_version IS NOT NULL AND {IS_PRODUCTION}",
    }
    updated_df = with_columns(
        flagged_df,
        current_stage=f"coalesce({first_matching_label(transitions)}, current_stage)",
        tags=f"IF(promoted AND NOT ({is_repromotion}), {merged_tags('tags', 'audit')}, tags)",
    )
    return updated_df.select(*versions_df.columns, "promoted")


def artifact_run_id() -> str:
    """Return SQL for the ID of the run storing a version's artifacts, trying the source URI, run_id, then tags."""
    source_run_id = r"regexp_extract(source, r'\Aruns:/([^/]+)/model\z', 1)"
    return first_non_empty(
        source_run_id, "run_id", "tags['run_id']", "tags['source_run_id']"
    )


def _model_experiments(experiments_df: DataFrame) -> DataFrame:
    return experiments_df.filter("model_name IS NOT NULL").select(
        "experiment_id", "model_name"
    )


def _tagged_metric(name: str) -> str:
    keys = (name, f"metric.{name}", f"metrics.{name}")
    return f"coalesce({', '.join(number(f'tags[{quoted(key)}]') for key in keys)})"
