"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Uses the column-wise method of Bauer, Cox, Rosone and Sciortino (2012). Each round prepends one symbol to every
string's current longest suffix in a single sequential file-to-file pass. Besides the text, memory holds a few
integers per string and one block of rows. A symbol may span several bytes, which reduces the number of rounds.
"""

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from ridegauge.llm.batches import pack_byte_windows

MAX_SYMBOL_BYTES = 8
ROW_BITS = 21
BLOCK_ROWS = 1 << 20
# BWT placeholder for a suffix that has not been extended. Sorts after every real symbol.
NO_SYMBOL = 2**31 - 1


class SuffixBlock(NamedTuple):
    """Sorted suffixes, each with its preceding symbol, LCP with the previous row (in symbols) and start byte offset."""

    bwt: np.ndarray
    lcp: np.ndarray
    start: np.ndarray


class _RangeMinimumQuery:
    """A sparse table for constant-time range minimum queries over one block's LCP values."""

    def __init__(self, values: np.ndarray):
        self.table = np.empty((len(values).bit_length(), len(values)), values.dtype)
        self.table[0] = values
        for level in range(1, len(self.table)):
            half = 1 << (level - 1)
            prev_level = self.table[level - 1]
            np.minimum(
                prev_level[:-half], prev_level[half:], out=self.table[level, :-half]
            )

    def lowered(
        self, upper_bound: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the minimum of ``upper_bound`` and the values in each range ``[start, end)``, which may be empty."""
        active = np.flatnonzero((end > start) & (upper_bound > 0))
        start = start[active]
        end = end[active]
        result = upper_bound.copy()
        level = np.frexp(end - start)[1] - 1
        range_min = np.minimum(
            self.table[level, start], self.table[level, end - (1 << level)]
        )
        result[active] = np.minimum(upper_bound[active], range_min)
        return result


class _InsertionRound:
    """Computes insertion positions for the suffixes at ``rows`` after prepending ``symbols``.

    Inputs must be sorted by symbol, then row. A new suffix sorts after those that start with a smaller symbol, or that
    prepend the same symbol to an earlier row. Its LCP with each neighbour is one more than the minimum LCP up to the
    nearest occurrence of that symbol in the BWT.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
        n_strings: int,
        max_lcp: int,
    ):
        self.symbols = symbols
        self.rows = rows
        self.starts = starts
        self.limit = max_lcp
        self.new_rows = np.full(len(rows), n_strings)
        self.least_above = np.full(len(rows), -1)
        self.least_below = np.full(len(rows), max_lcp - 1)
        self.met_below = np.zeros(len(rows), bool)

    def scan(self, blocks: Iterable[SuffixBlock]) -> Iterator[SuffixBlock]:
        """Write the symbols into each block's BWT, accumulate ranks and LCP minima, and yield the block."""
        offset = 0
        for block in blocks:
            size = len(block.bwt)
            local_rows = self.rows - offset
            row_start = np.clip(local_rows, 0, size)
            row_end = np.clip(local_rows + 1, 0, size)
            in_block = row_start < row_end
            block.bwt[local_rows[in_block]] = self.symbols[in_block]
            keys = np.arange(size + 1)
            keys[:-1] |= np.left_shift(block.bwt, ROW_BITS, dtype=np.int64)
            keys[:-1].sort()
            keys[-1] = -1
            rank = np.searchsorted(keys[:-1], self.symbols << ROW_BITS | row_start)
            self.new_rows += rank

            rmq = _RangeMinimumQuery(block.lcp)
            prev_row, next_row = (
                keys[index] - (self.symbols << ROW_BITS)
                for index in (rank - 1, rank + in_block)
            )
            has_prev = prev_row >= 0
            has_next = (next_row >= 0) & (next_row < size)
            upper_bound = np.where(has_prev, self.limit - 1, self.least_above)
            self.least_above = rmq.lowered(
                upper_bound, np.where(has_prev, prev_row + 1, 0), row_end
            )
            end = np.where(self.met_below, 0, np.where(has_next, next_row + 1, size))
            self.least_below = rmq.lowered(self.least_below, row_end, end)
            self.met_below |= has_next
            offset += size
            yield block

    def insert(
        self, blocks: Iterable[SuffixBlock], block_rows: int
    ) -> Iterator[SuffixBlock]:
        """Merge the new suffixes into the scanned blocks and yield blocks of at most ``block_rows`` rows."""
        old_rows_before = self.new_rows - np.arange(len(self.new_rows))
        next_lcp = np.where(self.met_below, self.least_below + 1, 0)
        n_old = n_new = 0
        for block in blocks:
            offset = n_old + n_new
            n_old = n_old + len(block.bwt)
            new = slice(
                n_new, n_new := np.searchsorted(old_rows_before, n_old, side="right")
            )
            positions, is_old = self.new_rows[new] - offset, np.ones(
                n_old + n_new - offset, bool
            )
            is_old[positions] = False
            merged = SuffixBlock(
                *(np.empty(len(is_old), column.dtype) for column in block)
            )
            for column, old, added in zip(
                merged, block, (NO_SYMBOL, self.least_above[new] + 1, self.starts[new])
            ):
                column[is_old], column[positions] = old, added
            predecessors = slice(
                *np.searchsorted(self.new_rows, [offset - 1, offset + len(is_old) - 1])
            )
            merged.lcp[self.new_rows[predecessors] + 1 - offset] = next_lcp[
                predecessors
            ]
            yield from _split_into_blocks(merged, block_rows)


def _split_into_blocks(rows: SuffixBlock, block_rows: int) -> Iterator[SuffixBlock]:
    for start in range(0, len(rows.bwt), block_rows):
        yield SuffixBlock(*(column[start : start + block_rows] for column in rows))


def sort_suffixes(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    stride: int,
    max_lcp: int,
    scratch_dir: str,
    block_rows: int = BLOCK_ROWS,
) -> Iterator[SuffixBlock]:
    """Yield the sorted suffixes of a string collection in blocks.

    String ``i`` consists of ``lengths[i]`` symbols, spaced ``stride`` apart from ``starts[i]``. Empty suffixes come
    first, and LCP values are capped at ``max_lcp`` symbols. Each call creates and removes its own subdirectory of
    ``scratch_dir``, so task attempts never share temporary files.
    """
    rows = np.arange(len(starts))
    ends = (starts + lengths * stride).astype(np.uint32)
    empty_suffixes = SuffixBlock(
        np.full(len(rows), NO_SYMBOL, np.int32),
        np.zeros(len(rows), np.min_scalar_type(max_lcp)),
        ends,
    )
    schema = pa.record_batch(empty_suffixes._asdict()).schema
    blocks = _split_into_blocks(empty_suffixes, block_rows)

    fs, base_dir = FileSystem.from_uri(scratch_dir)
    temp_dir = f"{base_dir}/suffixes-{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        for column in reversed(range(lengths.max(initial=0))):
            string_ids = np.flatnonzero(lengths > column)
            positions = starts[string_ids] + column * stride
            new_symbols = symbols[positions].astype(np.int64)
            order = np.argsort(new_symbols << 32 | rows[string_ids])
            insertion = _InsertionRound(
                new_symbols[order],
                rows[string_ids[order]],
                positions[order],
                len(rows),
                max_lcp,
            )
            path = f"{temp_dir}/{column}.arrow"
            with fs.open_output_stream(path) as sink, pa.ipc.new_stream(
                sink, schema
            ) as writer:
                for block in insertion.scan(blocks):
                    writer.write_batch(pa.record_batch(list(block), schema=schema))
            rows[string_ids[order]] = insertion.new_rows
            blocks = insertion.insert(_read_and_delete(fs, path), block_rows)
        yield from blocks
    finally:
        fs.delete_dir(temp_dir)


def _read_and_delete(fs: FileSystem, path: str) -> Iterator[SuffixBlock]:
    """Stream the blocks from one round's file, then delete the file."""
    with fs.open_input_stream(path) as source:
        for batch in pa.ipc.open_stream(source):
            yield SuffixBlock(*(column.to_numpy() for column in batch.columns))
    fs.delete_file(path)


def find_repeat_offsets(
    data: np.ndarray, offsets: np.ndarray, min_length: int, scratch_dir: str
) -> np.ndarray:
    """Return the start offsets of all ``min_length``-byte substrings that occur more than once in the texts.

    ``offsets`` delimits the texts in ``data``, and each text must be at least ``min_length`` bytes long. A text is
    indexed once per byte alignment within a symbol, so that a suffix starts at every byte.
    """
    width = max(
        size for size in range(1, MAX_SYMBOL_BYTES + 1) if min_length % size == 0
    )
    starts = (offsets[:-1, None] + np.arange(width)).ravel()
    lengths = (np.repeat(offsets[1:], width) - starts) // width
    is_repeat = np.zeros(len(data), bool)
    prev_start = 0
    _, symbols = np.unique(pack_byte_windows(data, width), return_inverse=True)
    for block in sort_suffixes(
        symbols, starts, lengths, width, min_length // width, scratch_dir
    ):
        matches_prev = block.lcp == min_length // width
        is_repeat[block.start[matches_prev]] = is_repeat[
            np.append(prev_start, block.start[:-1])[matches_prev]
        ] = True
        prev_start = block.start[-1]
    return np.flatnonzero(is_repeat)
