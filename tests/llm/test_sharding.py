import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from ridegauge.llm.queries import balanced_shard_manifest
from ridegauge.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    prose,
    with_clashing_columns,
)


def group_by_shard(rows) -> list[list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return list(shards.values())


def assert_balanced(rows, n_shards):
    total_size = sum(row.size for row in rows)
    max_row_size = max(row.size for row in rows)
    for boundary in range(1, n_shards):
        cumulative_size = sum(row.size for row in rows if row.shard < boundary)
        assert (
            abs(cumulative_size - total_size * boundary / n_shards) <= max_row_size / 2
        )


def test_shards_are_sorted_ranges_balanced_by_size(spark):
    rows = [
        (number**4, prose(number, 1 + number % 40)) for number in range(600)
    ] + EDGE_CASE_ROWS[:-1]
    result = assign_shards(
        with_clashing_columns(documents(spark, rows)), 5, ranges_per_shard=3
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in result
    ) == to_sorted_tuples(rows)
    assert all(
        row.size == len((row.text or "").encode()) + 1 and row.number == "number"
        for row in result
    )
    ids = [
        -(2**63) if row.doc_id is None else row.doc_id
        for shard in group_by_shard(result)
        for row in shard
    ]
    assert ids == sorted(ids)
    assert_balanced(result, 5)


def test_constant_sort_key_writes_balanced_shards(spark, out):
    docs = documents(spark, [(number, "the same text") for number in range(400)])
    write_shards(assign_shards(docs, 4, order_by=F.lit(7)), out)
    assert [
        len(shard) for shard in group_by_shard(spark.read.parquet(out).collect())
    ] == [100] * 4


def test_heavily_duplicated_rows_are_split_across_shards(spark):
    rows = (
        [(number, prose(number, 5)) for number in range(200)]
        + [(77, "the same row")] * 900
        + [(None, None)] * 5000
    )
    result = assign_shards(
        with_clashing_columns(documents(spark, rows)), 8, ranges_per_shard=2
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in result
    ) == to_sorted_tuples(rows)
    assert all(row.number == "number" for row in result)
    ids = [
        -1 if row.doc_id is None else row.doc_id
        for shard in group_by_shard(result)
        for row in shard
    ]
    assert ids == sorted(ids)
    assert_balanced(result, 8)


def test_fewer_rows_than_shards(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
    result = assign_shards(
        documents(spark, [(1, "a"), (1, "a"), (2**63 - 1, "b" * 500)]), 8
    ).collect()
    assert sum(map(len, group_by_shard(result))) == 3 and all(
        0 <= row.shard < 8 for row in result
    )


def test_manifest(spark, small):
    texts = {
        row.doc_id: row.text.encode()
        for row in spark.read.parquet(f"{small.dir}/documents.parquet").collect()
    }
    result = balanced_shard_manifest(spark, small.dir).collect()
    assert {row.doc_id: row.text_crc32 for row in result} == {
        doc_id: zlib.crc32(text) for doc_id, text in texts.items()
    }
    assert len(group_by_shard(result)) == 8
    assert len({(texts[row.doc_id], row.shard) for row in result}) == len(
        set(texts.values())
    )
    assert_balanced(result, 8)
