import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from xxhash import xxh64_intdigest

from ridegauge.llm.components import connected_components
from ridegauge.llm.golay import build_syndrome_table, find_nearby_codewords
from ridegauge.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SMALL_BATCHES,
    split_ascii_words,
    to_sorted_tuples,
    documents,
    prose,
    with_clashing_columns,
)

ORIGINAL_TEXT = prose("original", 400)
ROWS = [
    *((number, f"{ORIGINAL_TEXT} {prose(number, number)}") for number in range(40)),
    *((number, prose(number, 30)) for number in range(40, 60)),
    *EDGE_CASE_ROWS,
]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def simhash(text) -> int:
    words = split_ascii_words(text)
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return to_signed_int64(
        sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@settings(database=None, deadline=None)
@given(SMALL_BATCHES)
def test_fingerprints_match_brute_force(texts):
    assert compute_fingerprints(pa.array(["cut off", *texts])[1:], 3).tolist() == list(
        map(simhash, texts)
    )


def test_nearby_codewords_include_nearest_codeword_of_each_single_bit_flip():
    words = np.random.default_rng(1).integers(1 << 23, size=20_000)
    syndrome_table = build_syndrome_table()
    nearby = find_nearby_codewords(words, syndrome_table)
    assert nearby[:, 0].min() >= 0 and nearby.max() < 4096
    for bit in range(23):
        assert (
            (nearby == find_nearby_codewords(words ^ (1 << bit), syndrome_table)[:, :1])
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize("distance, bucket_limit", [(2, 1000), (2, 2), (1, 2)])
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, bucket_limit
):
    rng, fingerprints = random.Random(5), set()
    for first_bit, second_bit in combinations(range(0, 64, 3), 2):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base ^ (1 << first_bit) ^ (1 << second_bit),
            base ^ (0b111 << first_bit % 60),
        }
    cluster_center = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 15)]
    fingerprints |= {
        cluster_center
        ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 7)))
        for _ in range(400)
    }
    fingerprints = [to_signed_int64(value) for value in fingerprints]
    edges = build_fingerprint_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        distance,
        bucket_limit,
    )
    assert find_connected_components(
        fingerprints, edges.collect()
    ) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(-30, 30), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (500, node) for node in range(100, 200)
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "high long, low long")
        ).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in ROWS]
    distinct = {value for _, value in fingerprints}
    roots = find_connected_components(distinct, find_near_duplicate_pairs(distinct, 2))
    ids_by_root = {
        root: [i for i, value in fingerprints if roots[value] == root and i is not None]
        for root in roots.values()
    }
    assert len(ids_by_root) < len(distinct)
    docs = with_clashing_columns(documents(spark, ROWS))
    expected = [
        (doc_id, value, min(ids_by_root[roots[value]], default=None))
        for doc_id, value in fingerprints
    ]
    assert to_sorted_tuples(
        find_near_duplicate_groups(docs).collect()
    ) == to_sorted_tuples(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id").collect()
    ) == to_sorted_tuples(
        [min(members, default=None)] for members in ids_by_root.values()
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
