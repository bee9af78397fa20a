import pytest
from pyspark.sql import functions as F

from ridegauge.llm.line_chunks import split_line_chunks, deduplicate_chunks
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    lines,
    with_clashing_columns,
)

PASSAGE = lines("passage", 60)
ROWS = [
    (1, f"{lines(1, 7)}\n{PASSAGE}"),
    (2, f"{lines(2, 2)}\n{PASSAGE}\n{lines(3, 5)}"),
    (3, f"{lines(1, 7)}\n{PASSAGE}"),
    (4, "a single line"),
    (5, "a single line"),
    (6, "\n\n\n\n"),
    (7, "\n\n\n\n"),
    (8, f"{lines(8, 30)}\n{lines(8, 30)}\n"),
    *EDGE_CASE_ROWS,
]


def collect_chunks(spark, rows):
    chunks_col = split_line_chunks(F.col("text")).alias("chunks")
    return (
        documents(spark, rows)
        .distinct()
        .orderBy("doc_id", F.xxhash64("text"))
        .select("*", chunks_col)
        .collect()
    )


def test_chunks_reconstruct_text_and_are_shift_resistant(spark):
    rows = collect_chunks(spark, ROWS)
    for row in rows:
        assert (
            row.chunks is None
            if row.text is None
            else "\n".join(row.chunks) == row.text
        )
        assert "\n" not in (row.text or "") or all(
            "\n" in chunk for chunk in row.chunks
        )
    doc1_chunks, doc2_chunks = (set(row.chunks) for row in rows if row.doc_id in (1, 2))
    assert sum(chunk.count("\n") + 1 for chunk in doc1_chunks & doc2_chunks) >= 45


def test_deduplication_matches_sequential_reference(spark):
    seen, expected = set(), {}
    for row in collect_chunks(spark, ROWS):
        retained_chunks = []
        for chunk in row.chunks or []:
            if (
                chunk not in seen
                or sum(bool(line.encode().strip()) for line in chunk.split("\n")) < 2
            ):
                retained_chunks.append(chunk)
            seen.add(chunk)
        text = "\n".join(retained_chunks)
        n_chunks = len(row.chunks or [])
        bytes_removed = len((row.text or "").encode()) - len(text.encode())
        expected[row.doc_id, row.text] = (
            row.doc_id,
            row.text and text,
            n_chunks,
            n_chunks - len(retained_chunks),
            bytes_removed,
        )
    result = deduplicate_chunks(documents(spark, ROWS)).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(expected[row] for row in ROWS)
    texts = {row.doc_id: row.text for row in result}
    assert (texts[1], texts[3], texts[5], texts[7]) == (
        ROWS[0][1],
        "",
        "a single line",
        "\n\n\n\n",
    )


def test_preserves_other_columns_and_avoids_python_udfs(spark):
    result_df = deduplicate_chunks(with_clashing_columns(documents(spark, ROWS[:3])))
    assert all(
        row[name] == name for row in result_df.collect() for name in CLASHING_COLUMNS
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_table_and_rejects_invalid_divisor(spark):
    assert deduplicate_chunks(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        deduplicate_chunks(documents(spark, []), divisor=1)
