"""Command-line interface: ``python -m ridegauge <job> --data-dir TABLES --out-dir OUTPUTS``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from ridegauge import plans, streaming
from ridegauge.errors import JobError
from ridegauge.plans import flow, housekeeping, releases, rollout
from ridegauge.session import build_session
from ridegauge.settings import DEFAULTS, Settings, parse_settings

Job = Callable[..., DataFrame]

REGISTRY_COMMANDS = {
    "prepare": releases.register_best_runs,
    "evaluate": releases.promotion_decisions,
    "promote": releases.release_best_runs,
}
# Excluded from the CLI, where approval must always be given explicitly with --approve.
PRE_APPROVED_JOBS = (
    releases.promote_to_production,
    flow.approved_retraining_flow,
    rollout.approved_tuned_release,
)
# A manual cleanup should show only the runs it changes, not every run.
RESULT_FORMATTERS = {housekeeping.cleanup_run_records: housekeeping.list_run_changes}

# Help text for job parameters other than the session and settings.
PARAMETER_HELP = {
    "data_dir": "folder of the input tables (default: paths.data_dir)",
    "out_dir": "folder for the outputs (default: paths.out_dir, else a new one in spark.checkpoint.dir)",
    "model_dir": "folder of a saved model, or of a registry whose Production version to use",
    "registry_dir": "folder of a registry whose Production version to serve",
    "drift_reference": "table of scored train rows that training wrote, to test against",
    "model_name": "registered model to check",
    "source": "file, folder or pattern to import",
    "city_id": "city that the imported data belongs to",
    "station_id": "station that the imported data belongs to",
    "monitor_id": "monitor that wrote the imported reports",
    "run_id": "run to check",
    "apply": "write the changes instead of listing them",
    "strict": "fail instead of falling back to the local model",
    "tune": "search the tree settings first",
    "approve": "allow stages in the registry to change",
}


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions that take a session and a data directory and return a DataFrame."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="ridegauge", description="Run one job and show its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        _add_command(subparsers, name, RESULT_FORMATTERS.get(job, job))
    registry_parser = subparsers.add_parser(
        "registry", help="Prepare, evaluate or promote model versions."
    )
    registry_subparsers = registry_parser.add_subparsers(required=True, metavar="step")
    for name, job in REGISTRY_COMMANDS.items():
        _add_command(registry_subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the named job. Return exit status 1 if it fails a check or a quality gate."""
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        settings = _settings(options)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    params = {**vars(settings.paths), **vars(options), "settings": settings}
    if not params["data_dir"]:
        parser.error("give --data-dir or set paths.data_dir")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("ridegauge").setLevel(logging.INFO)
    job_kwargs = {
        name: params[name]
        for name in inspect.signature(options.job).parameters
        if name in params
    }
    try:
        result_df = options.job(build_session(options.master), **job_kwargs)
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=60)
    return 0


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    reads_tables = list(signature.parameters)[:2] == ["spark", "data_dir"]
    has_supported_params = set(signature.parameters) <= {
        "spark",
        "settings",
        *PARAMETER_HELP,
    }
    is_query = (
        reads_tables
        and has_supported_params
        and signature.return_annotation is DataFrame
    )
    return is_query and function not in PRE_APPROVED_JOBS


def _add_command(subparsers, name: str, job: Job) -> None:
    description = inspect.getdoc(job).replace(":func:", "").replace("`", "")
    command = subparsers.add_parser(
        name, help=description.partition("\n\n")[0], description=description
    )
    command.set_defaults(job=job)
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name not in PARAMETER_HELP:
            continue
        kwargs_by_type = {bool: {"action": "store_true"}, int: {"type": int}}
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            help=PARAMETER_HELP[parameter.name],
            default=argparse.SUPPRESS,
            required=parameter.default is parameter.empty
            and parameter.name != "data_dir",
            **kwargs_by_type.get(parameter.annotation, {}),
        )
    command.add_argument("--config", type=Path, help="TOML file of settings")
    command.add_argument(
        "--set", action="append", default=[], metavar="KEY=VALUE", help="one setting"
    )
    command.add_argument("--master", help="Spark master, unless spark-submit gives one")
    command.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet table"
    )
    command.add_argument(
        "--rows", type=int, default=20, help="rows of the result to show otherwise"
    )


def _settings(options: argparse.Namespace) -> Settings:
    settings = (
        parse_settings(options.config.read_text(encoding="utf-8"))
        if options.config
        else DEFAULTS
    )
    for override in options.set:
        settings = parse_settings(override, settings)
    return settings
