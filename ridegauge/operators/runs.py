"""Model eligibility checks and metadata cleanup for tracked experiment runs."""

from pyspark.sql import DataFrame

from ridegauge.frames import with_columns
from ridegauge.functions.literals import sql_string_list, sql_map, named_struct, quoted
from ridegauge.functions.numbers import finite_or_null
from ridegauge.functions.text import (
    first_matching_label,
    first_non_empty,
    full_match,
    trim_whitespace,
)
from ridegauge.functions.times import format_compact_hour

BEST_FIRST = "test_r2 DESC, test_rmse, run_id"

# Normalised param and tag keys that record whether a run passed validation.
VALIDATION_KEYS = ("validation_passed", "gate_passed")
# Lowercase patterns for run names auto-generated by tracking tools.
AUTO_NAME_PATTERNS = (
    "",
    r"[a-z]+-[a-z]+-\d+",
    r"run\d+",
    r"run_\d{4}-\d{2}-\d{2}.*",
    r"untitled.*",
)
# Params included in a generated note, mapped to their labels.
NOTE_PARAMS = {"n_estimators": "trees", "max_depth": "depth", "learning_rate": "lr"}
REQUIRED_TAGS = ("stage", "algo", "dataset_hash", "author", "git_commit")


def metric(name: str) -> str:
    """Return SQL for a run's metric, which is null if missing or non-finite."""
    return finite_or_null(f"metrics[{quoted(name)}]")


def merged_tags(tags: str, updates: str) -> str:
    """Return SQL that upserts the non-null entries of the ``updates`` map into a nullable tag map."""
    non_null_updates = f"map_filter({updates}, (key, value) -> value IS NOT NULL)"
    return f"map_zip_with(coalesce({tags}, map()), {non_null_updates}, (key, old, new) -> coalesce(new, old))"


def with_eligibility(runs: DataFrame) -> DataFrame:
    """Add ``test_r2``, ``test_rmse``, ``evaluated`` (both are finite) and ``eligible``.

    An evaluated run is eligible unless it is known to be unfinished or to have failed validation.
    """
    validation_flag = (
        f"coalesce({_validation_flag('params')}, {_validation_flag('tags')}, 'true')"
    )
    metrics_df = with_columns(
        runs, test_r2=metric("test_r2"), test_rmse=metric("test_rmse")
    )
    return with_columns(
        with_columns(
            metrics_df, evaluated="test_r2 IS NOT NULL AND test_rmse IS NOT NULL"
        ),
        eligible=f"evaluated AND upper(coalesce(status, 'FINISHED')) = 'FINISHED' "
        f"AND lower({validation_flag}) = 'true'",
    )


def with_stage_and_algo(runs: DataFrame) -> DataFrame:
    """Add ``stage`` and ``algo`` from each run's tags, or infer them from its params, metrics and name."""
    algo_rules = {
        "rf": _has_keys("params", "n_estimators", "max_depth", "criterion"),
        "xgb": _has_keys("params", "n_estimators", "max_depth"),
        "lgbm": _has_keys("params", "num_leaves"),
        "mlp": _has_keys("params", "learning_rate_init"),
        "lr": _has_keys("params", "alpha", "fit_intercept"),
        "persistence": _run_name_contains("persistence"),
        "hourly_mean": f"{_run_name_contains('hourly')} AND {_run_name_contains('mean')}",
        "check": _run_name_contains("drift"),
    }
    stage_rules = {
        "drift": "exists(map_keys(metrics), key -> contains(key, 'drift'))",
        "baseline": f"{_run_name_contains('persistence')} OR {_run_name_contains('hourly_mean')}",
        "tune": "exists(map_keys(metrics), key -> contains(key, 'cv_'))",
        "train": f"{_has_keys('metrics', 'test_rmse')} OR {_has_keys('metrics', 'val_rmse')}",
        "debug": _run_name_contains("debug"),
    }
    algo_tags = ("tags['algo']", "tags['model_type']", "tags['estimator']")
    return with_columns(
        runs,
        stage=first_non_empty(
            "tags['stage']", first_matching_label(stage_rules, "train")
        ),
        algo=first_non_empty(*algo_tags, first_matching_label(algo_rules, "unknown")),
    )


def with_proposed_cleanup(runs: DataFrame) -> DataFrame:
    """Add the proposed metadata cleanup for each run.

    The new columns are ``renamed``, ``new_name``, one per required tag, ``note``, the merged
    ``new_tags`` and the list of ``changes``.
    """
    hash_candidates = (
        "tags['dataset_hash']",
        "params['dataset_hash']",
        "tags['data_hash']",
        "'unknown'",
    )
    normalised_name = f"lower({trim_whitespace('run_name')})"
    proposed_df = with_columns(
        with_stage_and_algo(runs),
        renamed=f"run_name IS NULL OR {full_match(normalised_name, '|'.join(AUTO_NAME_PATTERNS))}",
        dataset_hash=f"left({first_non_empty(*hash_candidates)}, 12)",
        author=first_non_empty("tags['author']", "'unknown'"),
        git_commit=first_non_empty(
            "tags['git_commit']", "params['git_commit']", "'unknown'"
        ),
        note=_note(),
    )
    managed_tags = (*REQUIRED_TAGS, "note")
    merged_df = with_columns(
        proposed_df,
        new_name=f"IF(renamed, concat_ws('__', stage, algo, {format_compact_hour('start_time')}), run_name)",
        new_tags=merged_tags("tags", sql_map({name: name for name in managed_tags})),
    )
    fields = {"run_name": ("run_name", "new_name")}
    fields |= {f"tags.{name}": (f"tags['{name}']", name) for name in managed_tags}
    change_structs = ", ".join(
        named_struct({"field": quoted(field), "old_value": old, "new_value": new})
        for field, (old, new) in fields.items()
    )
    return with_columns(
        merged_df,
        changes=f"filter(array({change_structs}), pair -> NOT pair.old_value <=> pair.new_value)",
    )


def _note() -> str:
    """Return SQL that keeps a note over five characters long, or else summarises any hyperparameters and RMSE."""
    rmse_exprs = ", ".join(
        f"IF({metric(key)} IS NULL, NULL, format_string('{label} %.2f', {metric(key)}))"
        for key, label in (("test_rmse", "test RMSE"), ("rmse", "RMSE"))
    )
    param_exprs = ", ".join(
        f"concat('{label}=', params['{key}'])" for key, label in NOTE_PARAMS.items()
    )
    summary = f"nullif(concat_ws(' ', {param_exprs}, coalesce({rmse_exprs})), '')"
    existing_note = "tags['note']"
    return f"IF(length({trim_whitespace(existing_note)}) > 5, {existing_note}, coalesce(concat(algo, ' run. ', {summary}), {existing_note}))"


def _validation_flag(map_column: str) -> str:
    is_validation_key = (
        f"translate(lower(key), '.-', '__') IN ({sql_string_list(VALIDATION_KEYS)})"
    )
    flags = f"map_filter({map_column}, (key, value) -> value IS NOT NULL AND {is_validation_key})"
    return f"array_min(map_entries({flags})).value"


def _has_keys(map_column: str, *keys: str) -> str:
    return " AND ".join(f"map_contains_key({map_column}, '{key}')" for key in keys)


def _run_name_contains(substring: str) -> str:
    return f"contains(lower(run_name), '{substring}')"
