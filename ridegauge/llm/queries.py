"""Queries that run each corpus operator on its full table with production settings and return per-row results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.llm.corpus import read_corpus, text_or_empty
from ridegauge.llm.decontamination import flag_contamination
from ridegauge.llm.language_model import score_documents
from ridegauge.llm.line_chunks import deduplicate_chunks
from ridegauge.llm.main_text import (
    extract_main_text,
    fit_content_model,
    label_pages_from_markup,
)
from ridegauge.llm.pieces import round_trip_pieces
from ridegauge.llm.quality import (
    fit_quality_model,
    classify_quality,
    with_rule_statistics,
)
from ridegauge.llm.repeats import remove_repeated_substrings
from ridegauge.llm.sharding import assign_shards
from ridegauge.llm.simhash import find_near_duplicate_groups
from ridegauge.llm.surrogates import replace_personal_data
from ridegauge.session import checkpoint

N_SHARDS = 8
N_FOLDS, HELD_OUT_FOLD = 7, 2
SURROGATE_KEY_CONF = "spark.ridegauge.surrogate.secret"
PUBLIC_SURROGATE_KEY = "ridegauge"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on the pages whose markup identifies the article."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, fit_content_model(label_pages_from_markup(pages))
    )
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line chunks that occur earlier in the corpus and report the amount removed per document."""
    return deduplicate_chunks(_read_texts(spark, data_dir))


def balanced_shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest for eight size-balanced shards: each document's size in bytes, checksum, shard and slot.

    Documents are ordered by text hash, which mixes the sources and co-locates duplicates where balance allows.
    """
    docs = _read_texts(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    return assign_shards(docs, N_SHARDS, order_by=F.xxhash64("text")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return round_trip_pieces(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and whether it passes the quality filter."""
    statistics = checkpoint(
        with_rule_statistics(_read_texts(spark, data_dir)).drop("text")
    )
    model = fit_quality_model(statistics, read_corpus(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return classify_quality(statistics, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data (PII) in each document with surrogate values.

    The key is read from the session's ``spark.ridegauge.surrogate.secret``. The default is public and for testing only.
    """
    key = spark.conf.get(SURROGATE_KEY_CONF, PUBLIC_SURROGATE_KEY)
    return replace_personal_data(_read_texts(spark, data_dir), key).select(
        "doc_id", "text", "n_entities"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds, split by id hash."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS
    return score_documents(
        _read_texts(spark, data_dir), training=~fold.eqNullSafe(HELD_OUT_FOLD)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, reporting which items match and how closely."""
    return flag_contamination(
        _read_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the remainder."""
    return remove_repeated_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
