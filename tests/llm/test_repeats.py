import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridegauge.llm import fragments
from ridegauge.llm.batches import lengths_to_offsets, pack_byte_windows
from ridegauge.llm.collection_bwt import NO_SYMBOL, sort_suffixes
from ridegauge.llm.repeats import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    prose,
    with_clashing_columns,
)

PASSAGE = prose("passage", 90)
DIGITS = "".join(map(str, range(100, 300)))
ROWS = [
    *(
        (number, f"{prose(number, 7 * number)} {PASSAGE} {prose(-number, 40)}")
        for number in range(1, 8)
    ),
    (10, f"{prose(10, 50)}<{DIGITS[:200]}>{prose(11, 50)}<{DIGITS[300:499]}>"),
    (11, f"[{DIGITS[300:499]}]{prose(12, 50)}[{DIGITS[:200]}"),
    (12, "a" * 201),
    (13, "b" * 200),
    (14, "ho " * 900),
    (15, f"{prose(15, 60)} and again {prose(15, 60)}"),
    (16, f"{prose(16, 45)}é"),
    (17, f"{prose(16, 45)}è"),
    *EDGE_CASE_ROWS,
]


def brute_force_remove_repeats(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + length] for _, data in texts for i in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        repeat_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                repeat_mask[i : i + length] = True
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeated
        ]
        remaining_bytes = np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(data), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_bytes


def collect_repeat_results(docs, *args):
    rows = remove_repeated_substrings(docs, *args).collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize("width, block_rows", [(1, 1000), (1, 7), (3, 16)])
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path, width, block_rows):
    rng = random.Random(width)
    strings = [
        bytes(rng.choices(b"\x00a\xff", k=width * rng.randint(0, 12)))
        for _ in range(30)
    ] * 2
    data = b"".join(strings)
    offsets = lengths_to_offsets([len(string) for string in strings])
    suffixes = sorted(
        (
            string[i:],
            string_index,
            offsets[string_index] + i,
            int.from_bytes(string[i - width : i]) if i else NO_SYMBOL,
        )
        for string_index, string in enumerate(strings)
        for i in range(0, len(string) + 1, width)
    )
    expected_lcp = [
        min(len(commonprefix([a[0], b[0]])) // width, 6)
        for a, b in zip(suffixes, suffixes[1:])
    ]
    layout = (
        pack_byte_windows(np.frombuffer(data, np.uint8), width),
        offsets[:-1],
        np.diff(offsets) // width,
        width,
    )
    blocks = sort_suffixes(*layout, 6, str(tmp_path), block_rows)
    bwt, lcp, start = (np.concatenate(column).tolist() for column in zip(*blocks))
    assert (start, bwt, lcp) == (
        [suffix[2] for suffix in suffixes],
        [suffix[3] for suffix in suffixes],
        [0, *expected_lcp],
    )
    assert not list(tmp_path.iterdir())


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"abc" * 9]), max_size=30), min_size=1
    ),
    st.integers(1, 60),
)
def test_fragments_cover_each_window_once_and_are_content_defined(parts, length):
    texts = [b"".join(pieces) for pieces in parts]
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    with patch.object(fragments, "WINDOWS_AT_ONCE", 50):
        result = fragments.split_into_fragments(
            np.frombuffer(data, np.uint8), offsets, length
        )
    covered_windows = []
    anchors = {}
    repeat_flags = {}
    for text_index, start, end, anchor, may_repeat in zip(*result):
        windows = [data[i : i + length] for i in range(start, end - length + 1)]
        covered_windows += [(text_index, window) for window in windows]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert repeat_flags.setdefault(data[start:end], may_repeat) == may_repeat and (
            may_repeat or len(set(windows)) == len(windows)
        )
    assert covered_windows == [
        (n, text[i : i + length])
        for n, text in enumerate(texts)
        for i in range(len(text) - length + 1)
    ]


@pytest.mark.parametrize("max_variants", [1000, 2])
def test_removal_matches_brute_force(spark, max_variants):
    assert collect_repeat_results(
        with_clashing_columns(documents(spark, ROWS)), 200, max_variants
    ) == to_sorted_tuples(brute_force_remove_repeats(ROWS, 200))


@pytest.mark.parametrize("length", [13, 16])
def test_dense_overlapping_repeats(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 150))))
        for doc_id in range(40)
    ]
    assert collect_repeat_results(documents(spark, rows), length) == to_sorted_tuples(
        brute_force_remove_repeats(rows, length)
    )


def test_empty_table(spark):
    assert collect_repeat_results(documents(spark, [])) == []
