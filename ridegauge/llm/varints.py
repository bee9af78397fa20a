"""Unsigned varint (LEB128) encoding at seven bits per byte, for shuffling long sequences of mostly small integers."""

import numpy as np

from ridegauge.llm.batches import lengths_to_offsets


def pack_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as varints, returning the concatenated bytes and each value's byte offset."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def unpack_varints(data: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by :func:`pack_varints`."""
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(pending):
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | (data[positions] & 127)
    return values
