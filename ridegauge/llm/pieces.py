"""Encode and decode texts with a SentencePiece BPE vocabulary."""

import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ridegauge.llm.agenda import FIRST_PIECE_SYMBOL, MERGED, BpeMerger, to_code_points
from ridegauge.llm.batches import (
    to_binary_array,
    block_slices,
    to_byte_buffer,
    lengths_to_offsets,
    to_struct_array,
)
from ridegauge.llm.corpus import text_or_empty, with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"
# A private-use character absent from all pieces. Wrapping a word in it stops SentencePiece treating it as a full text.
SEPARATOR = "\U000f0000"
BLOCK_BYTES = 2 << 20
REMEMBERED_WORDS = 750_000
# Number of words concatenated per validation text, since SentencePiece is slow on both very short and long inputs.
WORDS_PER_CHECK = 16
ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Per-task encoder and decoder. Uses SentencePiece for the vocabulary, normalisation and reference output."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.ids = {}
        self.byte_ids = {}
        scores = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self.ids[piece], scores[piece] = piece_id, processor.get_score(piece_id)
                surfaces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
        if not self.byte_ids or any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.ids
        ):
            raise ValueError(
                "the vocabulary must keep pieces inside words and fall back to bytes"
            )
        self.surfaces = pa.array(surfaces, pa.binary())
        self.visible = np.array([bool(surface) for surface in surfaces])
        self.opens_word = np.zeros(len(surfaces), bool)
        if processor.normalize(SEPARATOR).startswith(WORD_BOUNDARY_MARKER):
            self.opens_word[
                [
                    piece_id
                    for piece, piece_id in self.ids.items()
                    if piece.startswith(WORD_BOUNDARY_MARKER)
                ]
            ] = True
        # Lookup table of byte pairs that can be adjacent within a piece or a UTF-8 character.
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        self.joins[
            tuple(
                zip(*{pair for piece in self.ids for pair in pairwise(piece.encode())})
            )
        ] = True
        self.merger = BpeMerger(self.ids, scores)
        self.known_words = self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, running BPE once per distinct word."""
        normalised = pa.array(
            [self.library.normalize(text) for text in texts.to_pylist()], pa.string()
        )
        data, text_offsets = to_byte_buffer(normalised)
        word_offsets = self._word_offsets(data, text_offsets)
        packed, offsets = to_byte_buffer(
            self._ids_of(to_binary_array(data, word_offsets))
        )
        ids = packed.view(np.int32)
        return pa.ListArray.from_arrays(
            offsets[np.searchsorted(word_offsets, text_offsets)] // ids.itemsize, ids
        )

    def _word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets no piece can span: before a run of word markers and between bytes no piece joins."""
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins[data[:-1], data[1:]]
        is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]] = (
            is_boundary[text_offsets]
        ) = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word. Cache misses are encoded in one batch and added to the cache."""
        n_cached = (
            len(self.known_words)
            if len(self.known_words) <= REMEMBERED_WORDS
            else REMEMBERED_WORDS // 2
        )
        encoded = pc.dictionary_encode(
            pa.concat_arrays([self.known_words[:n_cached], words])
        )
        new_words = (
            encoded.dictionary[n_cached:]
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        self.known_words = encoded.dictionary
        self.known_ids = pa.concat_arrays(
            [self.known_ids[:n_cached], self._merged(new_words)]
        )
        return self.known_ids.take(encoded.indices[n_cached:])

    def _merged(self, words: Sequence[str]) -> pa.Array:
        """Apply BPE merges to normalised words, validate against SentencePiece and return each word's packed ids."""
        parts = [part for word in words for part in (word, SEPARATOR)]
        offsets = lengths_to_offsets(list(map(len, parts)))
        symbols = self.merger.merge(to_code_points("".join(parts)), offsets)
        remaining = pc.dictionary_encode(symbols[symbols != MERGED])
        ids_by_symbol = pa.array(
            map(self._packed, remaining.dictionary.to_pylist()), pa.binary()
        )
        packed, packed_offsets = to_byte_buffer(ids_by_symbol.take(remaining.indices))

        texts = [
            SEPARATOR + "".join(batch) for batch in batched(parts, 2 * WORDS_PER_CHECK)
        ]
        prefix_length = len(self.library.encode(SEPARATOR))
        expected = chain.from_iterable(
            ids[prefix_length:] for ids in self.library.encode(texts, num_threads=1)
        )
        if not np.array_equal(packed.view(np.int32), np.fromiter(expected, np.int32)):
            raise ValueError(
                "the merges differ from the sentencepiece library's; is this a plain BPE model?"
            )
        return to_binary_array(
            packed, packed_offsets[lengths_to_offsets(symbols != MERGED)[offsets]]
        )[::2]

    def _packed(self, symbol: int) -> bytes:
        """Pack a symbol's token id, falling back to byte ids for an out-of-vocabulary character."""
        piece_id = (
            symbol - FIRST_PIECE_SYMBOL
            if symbol >= FIRST_PIECE_SYMBOL
            else self.ids.get(chr(symbol))
        )
        return array(
            "i",
            (
                map(self.byte_ids.get, chr(symbol).encode())
                if piece_id is None
                else [piece_id]
            ),
        ).tobytes()

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = sequences.flatten().fill_null(self.library.unk_id()).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.library.unk_id()
        )
        is_visible = self.visible[ids]
        bounds = lengths_to_offsets(is_visible)[
            lengths_to_offsets(pc.list_value_length(sequences).fill_null(0).to_numpy())
        ]
        ids = ids[is_visible]
        data, offsets = to_byte_buffer(self.surfaces.take(ids))
        texts = []
        for start, end in zip(bounds[:-1], bounds[1:]):
            has_prefix_space = start < end and self.opens_word[ids[start]]
            texts.append(
                _decode_utf8(
                    data[offsets[start] + has_prefix_space : offsets[end]].tobytes()
                )
            )
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _codec_udf(
    func: Callable[[PieceCodec, pa.Array], pa.Array],
    return_type: str,
    model_path: str | None,
) -> Callable:
    """Build an Arrow UDF that applies ``func`` block by block, with one codec per task."""
    model = Path(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for values in batches:
            for block in block_slices(values, BLOCK_BYTES):
                yield func(codec, values[block])

    return F.arrow_udf(process_batches, return_type)


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text`` without BOS or EOS tokens. Requires no shuffle.

    The model file is read on the driver, by default from the ``TOKENIZER_DIR`` directory. In every batch, each newly
    encoded word is validated against the sentencepiece library, and a mismatch fails the job.

    Null and empty texts produce no ids, and invalid UTF-8 bytes are read as U+FFFD. Rows are encoded independently.
    """
    encode_udf = _codec_udf(PieceCodec.encode, "array<int>", model_path)
    return docs.withColumn("ids", encode_udf(F.make_valid_utf8(text_or_empty())))


def decode_pieces(rows: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text decoded from the ``ids`` column.

    A null or empty list decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids
    decode as the unknown piece, and each byte piece that is not part of a valid UTF-8 character as U+FFFD.
    """
    return rows.withColumn(
        "decoded", _codec_udf(PieceCodec.decode, "string", model_path)("ids")
    )


def round_trip_pieces(
    docs: DataFrame, model_path: str | None = None, check_texts: bool = False
) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces`, using one Python process per task instead of two.

    With ``check_texts``, SentencePiece also encodes and decodes every full text, and a mismatch fails the job.
    """

    def round_trip(codec: PieceCodec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        decoded = codec.decode(ids)
        if check_texts:
            expected = codec.library.encode(texts.to_pylist(), num_threads=1)
            if ids.to_pylist() != expected or decoded.to_pylist() != list(
                map(codec.library.decode, expected)
            ):
                raise ValueError(
                    "a text's round trip differs from the sentencepiece library's"
                )
        return to_struct_array(ids=ids, decoded=decoded)

    round_trip_udf = _codec_udf(
        round_trip, "ids array<int>, decoded string", model_path
    )
    return with_struct_fields(docs, round_trip_udf(F.make_valid_utf8(text_or_empty())))
