"""Byte-pair encoding (BPE): merge each word's characters into vocabulary pieces in score order.

Each word has a priority queue of adjacent symbol pairs that form a piece, highest score first and leftmost on ties.
Merging the top pair invalidates the two overlapping pairs and enqueues at most two new ones. A symbol is a
character's code point, or ``FIRST_PIECE_SYMBOL`` plus the id of a multi-character piece.
"""

import sys
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

from ridegauge.llm.batches import lengths_to_parent_indices

FIRST_PIECE_SYMBOL = sys.maxunicode + 1
# Placeholder for a character that has been merged into the preceding symbol.
MERGED = -1
# Words up to this length use a matrix row as their queue; longer words use a heap to keep runtime near linear.
ROW_LENGTH = 32
_NO_PAIR = np.iinfo(np.int32).max


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


class BpeMerger:
    """Applies BPE merges using a lookup from each symbol pair to its score rank and merged piece."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        piece_to_symbol = {
            piece: FIRST_PIECE_SYMBOL + piece_id for piece, piece_id in ids.items()
        }
        piece_to_symbol |= {
            character: ord(character) for character in set("".join(ids))
        }
        score_to_rank = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self.merges = {
            piece_to_symbol[piece[:i]] << 32
            | piece_to_symbol[piece[i:]]: (
                score_to_rank[scores[piece]],
                piece_to_symbol[piece],
            )
            for piece in ids
            for i in range(1, len(piece))
            if piece[:i] in piece_to_symbol and piece[i:] in piece_to_symbol
        }
        self.pairs = pd.Index(np.fromiter(self.merges, np.int64))
        self.ranks, self.results = np.array(
            [*self.merges.values(), (_NO_PAIR, MERGED)], np.int32
        ).T.copy()

    def merge(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Fully merge the words delimited by ``offsets``, storing each symbol at its first character's index."""
        symbols = code_points.copy()
        is_long = np.diff(offsets) > ROW_LENGTH
        self._merge_side_by_side(symbols, offsets, ~is_long)
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            symbols[start:end] = self._merge_by_heap(symbols[start:end].tolist())
        return symbols

    def _merge_side_by_side(
        self, symbols: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> None:
        """Merge the selected words in place; each vectorised iteration merges the best pair of every word."""
        next_pos = np.arange(1, len(symbols) + 1)
        prev_pos = np.arange(-1, len(symbols))
        pair_ranks = np.full((len(word_mask), ROW_LENGTH), _NO_PAIR, np.int32)
        merged_symbols = np.empty_like(symbols)

        def enqueue_pairs(word_ids: np.ndarray, left_pos: np.ndarray) -> None:
            in_bounds = (left_pos >= offsets[word_ids]) & (
                next_pos[left_pos] < offsets[word_ids + 1]
            )
            word_ids = word_ids[in_bounds]
            left_pos = left_pos[in_bounds]
            pair_idx = self.pairs.get_indexer(
                symbols[left_pos] << 32 | symbols[next_pos[left_pos]]
            )
            (
                pair_ranks[word_ids, left_pos - offsets[word_ids]],
                merged_symbols[left_pos],
            ) = (self.ranks[pair_idx], self.results[pair_idx])

        pos_to_word, word_ids = lengths_to_parent_indices(
            np.diff(offsets)
        ), np.flatnonzero(word_mask)
        enqueue_pairs(
            pos_to_word[word_mask[pos_to_word]], np.flatnonzero(word_mask[pos_to_word])
        )
        while len(word_ids):
            best_pos = pair_ranks[word_ids].argmin(axis=1)
            has_pair = pair_ranks[word_ids, best_pos] < _NO_PAIR
            word_ids, best_pos = word_ids[has_pair], best_pos[has_pair]
            left = offsets[word_ids] + best_pos
            right = next_pos[left]
            pair_ranks[word_ids, best_pos] = pair_ranks[
                word_ids, best_pos + right - left
            ] = _NO_PAIR
            symbols[left], symbols[right] = merged_symbols[left], MERGED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            enqueue_pairs(np.tile(word_ids, 2), np.concatenate([prev_pos[left], left]))

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one word using a heap. Stale entries, whose symbols have changed, are skipped when popped."""
        size = len(symbols)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def build_entry(left: int) -> tuple | None:
            merge = (
                left >= 0
                and next_pos[left] < size
                and self.merges.get(symbols[left] << 32 | symbols[next_pos[left]])
            )
            return (
                (merge[0], left, next_pos[left], next_pos[next_pos[left]], merge[1])
                if merge
                else None
            )

        heap = list(filter(None, map(build_entry, range(size))))
        heapify(heap)
        while heap:
            _, left, right, end, piece = heappop(heap)
            if next_pos[left] == right and next_pos[right] == end:
                symbols[left], symbols[right] = piece, MERGED
                next_pos[left], next_pos[right], prev_pos[end] = end, 0, left
                for new_entry in filter(
                    None, (build_entry(prev_pos[left]), build_entry(left))
                ):
                    heappush(heap, new_entry)
        return symbols
