"""Retraining on the latest data after drift."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.frames import with_columns, union_by_name
from ridegauge.ml.evaluation import should_replace
from ridegauge.ml.model import DemandModel
from ridegauge.operators.accuracy import SUBGROUP_FIELDS, subgroup_metrics
from ridegauge.operators.splits import is_held_out
from ridegauge.schema import TARGET
from ridegauge.session import cached, run_concurrently, output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.sinks import write_table
from ridegauge.sources.tables import read_modelling_rows

_MODELS = ("old", "new")


def retrain_after_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit one model on the first year and one on both years, and compare them on held-out production hours.

    ``subgroups`` holds both models' metrics by season, weather and working day. The new ``model`` is
    saved only if it passes the quality gate and is no worse than the old one.
    """
    out_dir = output_folder(spark, out_dir, "retrain_after_drift")
    modelling_rows = read_modelling_rows(spark, data_dir, settings)
    with cached(
        with_columns(modelling_rows, held_out=is_held_out(settings.split))
    ) as rows:
        train = rows.filter("NOT held_out")
        holdout = rows.filter("held_out AND yr = 1")
        fit = partial(DemandModel.fit, features=settings.features, trees=settings.trees)
        old_model, new_model = run_concurrently(
            spark, lambda: fit(train.filter("yr = 0")), lambda: fit(train)
        )
        predictions = new_model.predict(
            old_model.predict(holdout, "old_prediction"), "new_prediction"
        )
        columns = ("instant", TARGET, "old_prediction", "new_prediction")
        scored = write_table(
            predictions.select(*columns, *SUBGROUP_FIELDS), f"{out_dir}/predictions"
        )

    by_model = union_by_name(
        *(
            with_columns(scored, model=f"'{name}'", prediction=f"{name}_prediction")
            for name in _MODELS
        )
    )
    metrics = subgroup_metrics(
        by_model, ["model"], TARGET, settings.gate.min_subgroup_rows
    )
    overall = write_table(metrics, f"{out_dir}/subgroups").filter("field = 'overall'")
    r2 = dict.fromkeys(_MODELS) | dict(overall.select("model", "r2").collect())
    should_promote = should_replace(r2["old"], r2["new"], settings.gate)
    if should_promote:
        new_model.save(spark, f"{out_dir}/model")
    r2_columns = {f"{name}_r2": F.lit(r2[name]).cast("double") for name in _MODELS}
    return scored.select(*columns).withColumns(
        {**r2_columns, "should_promote": F.lit(should_promote)}
    )
