"""Vectorised helpers for the Arrow batches that tasks receive."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def block_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Cut a batch of texts, or of id lists, into runs of at most ``limit`` bytes; a longer one is a run of its own."""
    sizes = (
        pc.multiply(pc.list_value_length(texts), 4)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    ends = lengths_to_offsets(sizes.fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
        )
        yield slice(start, stop)
        start = stop


def blockwise_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, limit: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """A column function that hands ``compute`` its texts in blocks, so that working memory follows ``limit``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in block_slices(texts, limit):
                yield compute(texts[block])

    return F.arrow_udf(apply, returns)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and the offsets of the texts in them."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    wide = texts.cast(pa.large_binary())
    _, starts, data = wide.buffers()
    first = np.frombuffer(starts, np.int64, wide.offset + 1)[-1]
    return np.frombuffer(data, np.uint8)[first : first + offsets[-1]], offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`bytes_of`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Every run of ``width`` bytes, at most eight, as an unsigned number that sorts as the bytes do."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(max(len(data) - width + 1, 0), ">u8", padded, strides=1) >> (
        64 - 8 * width
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and how many each text has. ASCII white space separates words."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(filled), np.diff(
        lengths_to_offsets(filled)[parts.offsets.to_numpy()]
    )


def dense_ids(values) -> np.ndarray:
    """Small integers that are equal exactly where ``values`` are."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def to_struct_array(**fields) -> pa.StructArray:
    """An array of structs with the given arrays as fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
