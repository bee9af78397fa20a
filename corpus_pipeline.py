"""Prepare a training corpus: filter, deduplicate, decontaminate and tokenise the ``documents`` table."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ridegauge.llm import stages
from ridegauge.session import build_session

PIPELINE_STAGES = [
    ("quality_rules", stages.filter_quality),
    ("line_dedup", stages.deduplicate_lines),
    ("simhash_near_dedup", stages.deduplicate_near_copies),
    ("benchmark_decontamination", stages.decontaminate),
    ("sentencepiece_encoding", stages.tokenise),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Return the documents in ``data_dir`` that pass all stages, with their token ids."""
    return stages.run_stages(spark, data_dir, PIPELINE_STAGES, out_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="folder for one new table per stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.out_dir).selectExpr(
        "count(*)", "sum(n_tokens)"
    ).show()
