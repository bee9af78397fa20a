"""Human-readable labels for coded values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.frames import project


def with_label(
    df: DataFrame,
    labels_df: DataFrame,
    field: str,
    code: str,
    output_col: str = "label",
) -> DataFrame:
    """Add the label matching the SQL expressions ``field`` and ``code``, or null if there is none.

    The lookup table has one row per known code, so it is small enough for Spark to broadcast automatically.
    """
    lookup_df = project(
        labels_df, _field="field", _code="code", **{output_col: "label"}
    )
    join_condition = F.expr(f"_field = {field} AND _code = {code}")
    return df.join(lookup_df, join_condition, "left").drop("_field", "_code")
