import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridegauge.llm import agenda, pieces
from ridegauge.llm.pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    prose,
    with_clashing_columns,
)

EDGE_CASE_TEXT = st.text(st.sampled_from(" ▁\n\raelnth<s>é😀"), max_size=50)


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes())


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text(max_size=30) | EDGE_CASE_TEXT, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(codec, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == codec.library.encode(texts)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.integers(3, 300) | st.integers(3, 31999) | st.just(28705), max_size=8
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(codec, sequences):
    sequences += [[1, *ids, 0, 2] for ids in sequences]
    decoded = codec.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [codec.library.decode(ids) for ids in sequences]


@pytest.mark.parametrize("row_length", [1, 5, 200])
def test_both_agenda_implementations_match_sentencepiece(
    codec, monkeypatch, row_length
):
    monkeypatch.setattr(agenda, "ROW_LENGTH", row_length)
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 20)
    for n in range(70):
        texts = [
            " " * n,
            "e" * n,
            prose(n, n),
            prose(n, n).replace(" ", ""),
            f"the{pieces.SEPARATOR * n}end",
        ]
        assert codec.encode(pa.array(texts)).to_pylist() == codec.library.encode(texts)


def test_encode_raises_on_incorrect_merge(codec, monkeypatch):
    monkeypatch.setattr(codec.merger, "merge", lambda characters, offsets: characters)
    with pytest.raises(ValueError, match="differ"):
        codec.encode(pa.array(["unremembered"]))


def test_round_trip_on_edge_case_rows(spark, codec):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " " * 100),
        (2, "ab" * 20_000),
        (3, "<s> </s> <unk> <0x0A>"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    encoded = [(doc_id, codec.library.encode(text or "")) for doc_id, text in rows]
    expected = to_sorted_tuples(
        (doc_id, ids, codec.library.decode(ids), "size") for doc_id, ids in encoded
    )
    for result_df in (
        decode_pieces(encode_pieces(docs_df)),
        round_trip_pieces(docs_df, check_texts=True),
    ):
        assert (
            to_sorted_tuples(
                result_df.select("doc_id", "ids", "decoded", "size").collect()
            )
            == expected
        )


def test_handles_invalid_token_ids_and_empty_table(spark, codec):
    invalid_ids_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, array(-1, NULL, 32000)) AS t(n, ids)"
    )
    assert [
        row.decoded for row in decode_pieces(invalid_ids_df).orderBy("n").collect()
    ] == ["", codec.library.decode([0] * 3)]
    assert encode_pieces(documents(spark, [])).collect() == []
