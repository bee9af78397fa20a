"""Corpus table schemas and DataFrame helpers shared by the operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.frames import join_summary

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet in ``data_dir``."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{data_dir.rstrip('/')}/{table}.parquet"
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> Column:
    """Build a composite key of ID and text hash that identifies documents even when IDs are null or duplicated.

    Rows with the same ID and text count as one document. Keys sort by ID, nulls first. Duplicate texts with different
    IDs get different keys, which avoids key skew.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_name = unique_column_name(df, "_record")
    df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_on_document_key(
    docs: DataFrame,
    summary: DataFrame,
    transform: Callable[[DataFrame, Mapping[str, Column]], DataFrame],
) -> DataFrame:
    """Left join ``summary`` to ``docs``, using temporary column names to avoid collisions, and apply ``transform``.

    ``summary`` must have at most one row per ``document`` key. ``transform`` receives the joined DataFrame and the
    summary columns keyed by their original names. These columns are null for unmatched documents and are dropped
    from the result.
    """
    aliases = {name: unique_column_name(docs, f"_{name}") for name in summary.columns}
    join_key = aliases["document"]
    joined = join_summary(
        docs.withColumn(join_key, document_key()),
        summary.toDF(*aliases.values()),
        [join_key],
    )
    return transform(
        joined, {name: F.col(alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def bounded_sample(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest unsigned ``hash_col`` values.

    Rows are filtered before sorting, so at most about twice that many are shuffled.
    """
    unit_hash = F.shiftrightunsigned(hash_col, 11) / 2**53
    fraction = (2 * max_rows + 50) / max(df.count(), 1)
    return df.filter(unit_hash < fraction).orderBy(unit_hash).limit(max_rows)
