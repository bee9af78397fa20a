import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ridegauge.llm.pieces import DEFAULT_MODEL
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    lines,
    prose,
    with_clashing_columns,
)

ITEM = prose("item", 30)
ESSAY = prose("essay", 3000)
CLEAN_DOCS = [(number, lines(number, 12)) for number in range(60)]
# Synthetic text, deliberately corrupted for the test.
LOW_QUALITY_DOCS = [
    (number, prose(number, 80).replace(" ", "$$$ ")) for number in range(100, 110)
]
INJECTED_DOCS = [
    (200, lines(3, 12)),
    (201, ESSAY),
    (202, f"{ESSAY} more"),
    (203, f"{prose(203, 50)} {ITEM} {prose(204, 50)}"),
    (204, f"{lines(204, 20)}\n{lines('shared', 40)}"),
    (205, f"{lines(205, 20)}\n{lines('shared', 40)}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS]
    ).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{path}/documents.parquet")
    labels = docs.filter("doc_id < 105").selectExpr(
        "doc_id", "int(doc_id < 100) AS quality"
    )
    labels.write.parquet(f"{path}/labels.parquet")
    documents(spark, [(1, ITEM)]).toDF("item_id", "text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_drops_expected_documents(spark, folder, out):
    result = {
        row.doc_id: row for row in corpus_pipeline.run(spark, folder, out).collect()
    }
    remaining_ids = {
        doc_id for doc_id, _ in [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS]
    }
    dropped_by_stage = []
    for name, _ in corpus_pipeline.PIPELINE_STAGES:
        input_ids = remaining_ids
        remaining_ids = {
            row.doc_id
            for row in spark.read.parquet(f"{out}/{name}").select("doc_id").collect()
        }
        dropped_by_stage.append(input_ids - remaining_ids)
    assert dropped_by_stage == [set(range(100, 110)), {200}, {202}, {203}, set()]
    assert all(result[doc_id].text == text for doc_id, text in CLEAN_DOCS)
    assert result[205].n_chars == len(result[205].text) < result[204].n_chars / 2
    assert all(row.n_tokens == len(row.ids) > 0 for row in result.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES[:-1])
def test_stages_preserve_columns_of_edge_case_rows(spark, folder, name, stage):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result = stage(spark, docs, folder)
    rows = result.collect()
    assert result.dtypes == docs.dtypes and -3 in {row.doc_id for row in rows}
    assert all(row[column] == column for row in rows for column in CLASHING_COLUMNS)


def test_tokenization_stage_matches_sentencepiece(spark, folder):
    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    _, stage = corpus_pipeline.PIPELINE_STAGES[-1]
    rows = stage(
        spark, with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), folder
    ).collect()
    assert to_sorted_tuples((row.doc_id, row.text) for row in rows) == to_sorted_tuples(
        EDGE_CASE_ROWS
    )
    for row in rows:
        token_ids = tokenizer.encode(row.text or "")
        assert (row.ids, row.n_tokens, row.decoded) == (
            token_ids,
            len(token_ids),
            tokenizer.decode(token_ids),
        )
        assert all(row[column] == column for column in CLASHING_COLUMNS)
