import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from ridegauge.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    prose,
    with_clashing_columns,
)

LONG = prose("long item", 70)
SHORT = prose("short item", 15)
BENCHMARK_ITEMS = [
    (1, LONG),
    (2, SHORT),
    (2, SHORT),
    (3, "Three little words"),
    (4, "ho " * 12),
    (5, None),
    (6, "?!"),
]
EDITED_TEXT = " ".join(
    "changed" if i == 30 else word for i, word in enumerate(LONG.split())
)
ROWS = [
    (1, f"{prose(1, 40)} {LONG} {prose(2, 9)} {SHORT}"),
    (2, f"{SHORT.upper().replace(' ', ',\n')}! {prose(3, 20)}"),
    (3, f"{prose(4, 25)} {EDITED_TEXT} {prose(5, 25)}"),
    (4, LONG.rsplit(" ", 4)[0]),
    (5, "He said three little words."),
    (6, "ho " * 30),
    (7, f"{prose(6, 50)} {LONG[:150]} {prose(7, 50)}"),
    (8, " ".join(reversed(LONG.split()))),
    (None, SHORT),
    *EDGE_CASE_ROWS,
]


def weighted_shingles(words, shingle_size) -> Counter:
    weights = Counter()
    for start in range(max(len(words) - shingle_size + 1, 1)):
        shingle = " ".join(words[start : start + shingle_size])
        weights[shingle] += len(shingle)
    return weights


def simhash(weights) -> int:
    weighted_hashes = [
        (xxh64_intdigest(shingle.encode(), 42), weight)
        for shingle, weight in weights.items()
    ]
    return sum(
        (sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) > 0) << bit
        for bit in range(64)
    )


def brute_force_window_matches(rows, config):
    for item_id, item_text in set(BENCHMARK_ITEMS):
        item_words = re.findall(r"\w+", (item_text or "").lower())
        window_size = len(item_words)
        shingle_size = min(len(item_words), 5)
        item_shingles = weighted_shingles(item_words, shingle_size)
        for doc_id, text in set(rows) if window_size else ():
            words = re.findall(r"\w+", (text or "").lower())
            for start in range(max(len(words) - window_size + 1, 1)):
                window_shingles = weighted_shingles(
                    words[start : start + window_size], shingle_size
                )
                similarity = (window_shingles & item_shingles).total() / (
                    window_shingles | item_shingles
                ).total()
                if similarity >= config.min_similarity:
                    if (
                        distance := (
                            simhash(window_shingles) ^ simhash(item_shingles)
                        ).bit_count()
                    ) <= config.radius:
                        yield doc_id, item_id, start, window_size, distance, similarity


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).toDF("item_id", "text")


@pytest.mark.parametrize(
    "matching, broadcast_limit",
    [(MatchConfig(), 10**6), (MatchConfig(radius=7, blocks=4), 0)],
)
def test_matches_equal_brute_force_window_search(spark, matching, broadcast_limit):
    matches_df = find_benchmark_matches(
        documents(spark, ROWS[:-1]), benchmark(spark), matching, broadcast_limit
    )
    assert to_sorted_tuples(matches_df.collect()) == to_sorted_tuples(
        brute_force_window_matches(ROWS[:-1], matching)
    )


def test_flags_only_exact_and_near_duplicates(spark):
    result = flag_contamination(
        with_clashing_columns(documents(spark, ROWS)), benchmark(spark)
    ).collect()
    assert len(result) == len(ROWS) and all(row.size == "size" for row in result)
    item_ids_by_doc = {row.doc_id: row.item_ids for row in result if row.contaminated}
    assert item_ids_by_doc == {
        1: [1, 2],
        2: [2],
        3: [1],
        4: [1],
        5: [3],
        6: [4],
        None: [2],
    }


def test_handles_empty_tables(spark):
    assert to_sorted_tuples(
        drop_contaminated(documents(spark, ROWS[:3]), benchmark(spark, [])).collect()
    ) == to_sorted_tuples(ROWS[:3])
    assert drop_contaminated(documents(spark, []), benchmark(spark)).collect() == []
