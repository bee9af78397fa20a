"""Pipeline stages that convert raw documents to token ids, and a runner that persists each stage's output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.llm.corpus import read_corpus
from ridegauge.llm.decontamination import drop_contaminated
from ridegauge.llm.line_chunks import deduplicate_chunks
from ridegauge.llm.pieces import round_trip_pieces
from ridegauge.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    with_rule_statistics,
)
from ridegauge.llm.simhash import drop_near_duplicates
from ridegauge.session import output_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit the quality model on ``labels`` and drop the documents it rejects, including null and empty texts."""
    statistics = with_rule_statistics(docs.select("doc_id", "text"))
    return drop_low_quality(
        docs, fit_quality_model(statistics, read_corpus(spark, data_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars`` for changed documents and drop those that lose every chunk."""
    deduped = deduplicate_chunks(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    row = F.col("row").withField("text", F.col("text"))
    is_changed = F.col("n_chunks_removed") > 0
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    all_chunks_removed = is_changed & (F.col("n_chunks_removed") == F.col("n_chunks"))
    return deduped.filter(~all_chunks_removed).select(row.alias("row")).select("row.*")


def deduplicate_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. All texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ``ids``, their ``decoded`` text and the token count ``n_tokens``.

    A null or empty text has no ids and decodes to an empty string.
    """
    return round_trip_pieces(docs).withColumn("n_tokens", F.size("ids").cast("long"))


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    out_dir: str | None = None,
) -> DataFrame:
    """Apply ``stages`` to ``documents``, writing each result as Parquet and reading it back for the next stage.

    Output tables are named after the stages and must not already exist. If ``out_dir`` is omitted, they are written
    to a new subdirectory of the shared directory.
    """
    base_path = output_folder(spark, out_dir, "corpus")
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in stages:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{base_path}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_path}/{name}")
    return docs
