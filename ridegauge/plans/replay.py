"""Backtest of the drift-triggered retraining policy over the production year."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ridegauge.frames import with_columns, create_dataframe, union_by_name, aggregate_by
from ridegauge.functions.literals import quoted
from ridegauge.ml.evaluation import should_replace
from ridegauge.ml.model import DemandModel
from ridegauge.operators.accuracy import overall_metrics
from ridegauge.operators.alerts import drift_alerts, input_weights
from ridegauge.operators.splits import is_held_out
from ridegauge.operators.two_sample import (
    union_samples,
    compare,
    flag_by_distance,
    count_values_by_sample,
)
from ridegauge.schema import FEATURES, TARGET
from ridegauge.session import cached, checkpoint, run_concurrently, output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.files import write_document
from ridegauge.sources.sinks import write_table
from ridegauge.sources.tables import read_modelling_rows

# Windows are calendar ranges, so month and season carry no drift signal.
MONITORED_FEATURES = tuple(name for name in FEATURES if name not in ("mnth", "season"))

# Windows are keyed by their first month; this sentinel sorts the whole first year before all of them.
_FIRST_YEAR = 0
_HISTORY_SCHEMA = (
    "first_month int, n bigint, model_version int, rmse double, r2 double, drifted_features array<string>, "
    "drift_share double, alert boolean, streak int, retrained boolean, old_r2 double, new_r2 double, promoted boolean"
)


def drift_retraining_loop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay the production year window by window under the retraining policy.

    Each window is scored by the deployed model and compared with the same months of the first year. After
    enough consecutive alerts, a challenger is trained on the data so far. It is promoted if it passes the quality
    gate and is no worse on the window's held-out hours. That window then becomes a second reference, and a feature
    is flagged only if it drifts from both. No step uses data from a later window.

    Models are saved to ``models/<version>``, ``production.json`` points to the last one deployed, and ``history`` has
    one row per window.
    """
    out_dir = output_folder(spark, out_dir, "drift_retraining_loop")
    drift = settings.drift
    windowed = with_columns(
        read_modelling_rows(spark, data_dir, settings),
        held_out=is_held_out(settings.split),
        first_month=f"IF(yr = 0, {_FIRST_YEAR}, mnth - (mnth - 1) % {drift.replay_months})",
    )
    history, alert_streaks = [], {}
    with cached(windowed) as rows:
        deployed_model = _DeployedModel(rows, out_dir, settings)
        for (month,) in sorted(
            rows.filter("yr = 1").select("first_month").distinct().collect()
        ):
            result = {
                "first_month": month,
                **deployed_model.watch(month),
                "retrained": False,
                "promoted": False,
            }
            result["streak"] = (
                alert_streaks.get(month - drift.replay_months, 0) + 1
                if result["alert"]
                else 0
            )
            if result["streak"] >= drift.retrain_streak:
                result |= deployed_model.retrain(month)
            alert_streaks[month] = 0 if result["promoted"] else result["streak"]
            history.append(result)
    return write_table(
        create_dataframe(spark, history, _HISTORY_SCHEMA), f"{out_dir}/history"
    )


class _DeployedModel:
    """The currently deployed model and the last window in its training data."""

    def __init__(self, rows: DataFrame, out_dir: str, settings: Settings):
        self._spark = rows.sparkSession
        self._rows = rows
        self._out_dir = out_dir
        self._settings = settings
        self._version = 0
        self._promote(self._learn(_FIRST_YEAR), _FIRST_YEAR)

    def watch(self, month: int) -> dict:
        """Return a window's error metrics and its drift, weighted by the model's feature scores."""
        drift = self._settings.drift
        current = self._rows.filter(f"first_month = {month}")
        reference_filters = [
            f"yr = 0 AND mnth BETWEEN {month} AND {month + drift.replay_months - 1}"
        ]
        if self._learnt_until != _FIRST_YEAR:
            reference_filters.append(f"first_month = {self._learnt_until}")
        sample_pairs = (
            with_columns(
                union_samples(self._rows.filter(condition), current),
                against=quoted(condition),
            )
            for condition in reference_filters
        )
        distances = compare(
            checkpoint(
                count_values_by_sample(
                    union_by_name(*sample_pairs), ["against"], MONITORED_FEATURES
                )
            ),
            ["against"],
        )
        flags_by_reference = flag_by_distance(
            distances.filter(f"n_reference >= {drift.min_rows}"), drift
        )
        flags = aggregate_by(
            flags_by_reference, ["column_name"], drifted="bool_and(drifted)"
        )
        alerts = drift_alerts(
            flags.join(self._weights(), "column_name", "left"), [], drift, "weight"
        )
        alert_result, metrics = run_concurrently(
            self._spark, alerts.first, lambda: _metrics(self._model, current)
        )
        should_alert = alert_result.alert and metrics["n"] >= drift.min_rows
        return {
            **metrics,
            **alert_result.asDict(),
            "alert": should_alert,
            "model_version": self._version,
        }

    def retrain(self, month: int) -> dict:
        """Train a challenger on data up to and including this window, and promote it if it qualifies."""
        challenger = self._learn(month)
        holdout = self._rows.filter(f"held_out AND first_month = {month}")
        old_r2, new_r2 = (
            _metrics(model, holdout)["r2"] for model in (self._model, challenger)
        )
        promoted = should_replace(old_r2, new_r2, self._settings.gate)
        if promoted:
            self._promote(challenger, month)
        return {
            "retrained": True,
            "old_r2": old_r2,
            "new_r2": new_r2,
            "promoted": promoted,
        }

    def _learn(self, month: int) -> DemandModel:
        train = self._rows.filter(f"NOT held_out AND first_month <= {month}")
        return DemandModel.fit(train, self._settings.features, self._settings.trees)

    def _promote(self, model: DemandModel, month: int) -> None:
        self._version += 1
        self._model, self._learnt_until = (
            replace(model, version=str(self._version)),
            month,
        )
        model_dir = f"{self._out_dir}/models/{self._version}"
        self._model.save(self._spark, model_dir)
        write_document(
            self._spark,
            f"{self._out_dir}/production.json",
            {"version": self._version, "model_dir": model_dir},
        )

    def _weights(self) -> DataFrame:
        document = {"scores": self._model.preprocessor.ranking()}
        schema = "scores array<struct<feature string, f_score double>>"
        return input_weights(create_dataframe(self._spark, [document], schema))


def _metrics(model: DemandModel, rows: DataFrame) -> dict:
    return overall_metrics(model.predict(rows), TARGET)
