"""Split texts into overlapping fragments by minimizer, so identical windows always get the same anchor."""

from typing import NamedTuple

import numpy as np

from ridegauge.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_byte_windows,
)

# Number of windows hashed per batch, sized to fit in the CPU cache.
WINDOWS_AT_ONCE = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Runs of consecutive windows that share a minimizer (``anchor``).

    ``text`` is the index of the source text. Only fragments with ``loops`` set can contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    loops: np.ndarray


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Fragments:
    """Split the texts at ``offsets`` in ``data`` into fragments of at most ``window`` windows each.

    If a fragment contains duplicate windows, its anchor substring occurs twice, so the anchor stays the same after
    the window slides past the first occurrence. Such fragments are flagged in ``loops``.
    """
    n_windows = len(data) - window + 1
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary, anchor_repeats = np.zeros((2, len(data) + 1), bool)
    is_boundary[offsets] = is_boundary[start_limits] = True
    run_anchors = [np.zeros(0, np.int64)]
    for batch_start in range(0, n_windows, WINDOWS_AT_ONCE):
        hashes, anchors = _compute_minimizers(
            data[batch_start : batch_start + WINDOWS_AT_ONCE + window], window
        )
        next_windows = slice(batch_start + 1, batch_start + len(anchors))
        same_anchor = anchors[1:] == anchors[:-1]
        is_boundary[next_windows] |= ~same_anchor
        anchor_repeats[next_windows] = (
            hashes[: len(same_anchor)] == anchors[1:]
        ) & ~is_boundary[next_windows]
        run_anchors.append(
            anchors[:WINDOWS_AT_ONCE][
                is_boundary[batch_start : min(batch_start + WINDOWS_AT_ONCE, n_windows)]
            ]
        )

    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    fragments_per_run = np.where(
        boundaries[:-1] < start_limits[text_indices],
        -(-np.diff(boundaries) // window),
        0,
    )
    run_indices = lengths_to_parent_indices(fragments_per_run)
    start = boundaries[run_indices] + window * (
        np.arange(len(run_indices)) - lengths_to_offsets(fragments_per_run)[run_indices]
    )
    stop = np.minimum(start + window, boundaries[run_indices + 1])
    repeats_to_start, repeats_to_stop = np.searchsorted(
        np.flatnonzero(anchor_repeats), [start + 1, stop]
    )
    return Fragments(
        text_indices[run_indices],
        start,
        stop + window - 1,
        np.concatenate(run_anchors)[run_indices],
        repeats_to_start < repeats_to_stop,
    )


def _compute_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all k-gram hashes (k up to a third of a window) and each window's minimum, both computed by doubling."""
    span = min(8, -(-window // 3))
    hashes = pack_byte_windows(data, span) * _HASH_MULTIPLIER
    while 6 * span <= window:
        left = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER
        hashes = left[:-span] + hashes[span:]
        span = 2 * span
    minimizers = hashes = hashes.view(np.int64)
    hashes_per_span = 1
    while span < window:
        step = min(hashes_per_span, window - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
        hashes_per_span = hashes_per_span + step
    return hashes, minimizers
