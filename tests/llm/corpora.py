"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from hypothesis import strategies as st

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
# Names that could collide with the operators' internal or output columns.
CLASHING_COLUMNS = (
    "document",
    "_document",
    "_record",
    "row",
    "number",
    "size",
    "kept",
    "fingerprint",
    "count",
    "a.b",
)
_TEXT_FRAGMENTS = st.sampled_from(
    [
        "a ",
        "a ",
        "a a b ",
        "B",
        "É",
        "#",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\xa0",
        "\u2028",
    ]
)
SMALL_BATCHES = st.lists(
    st.lists(_TEXT_FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=5
)


def prose(seed, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "né", "pu", "ra", "so", "tü", "ve", "zo", "th", "an"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def lines(seed, n_lines: int) -> str:
    return "\n".join(prose(f"{seed}/{line_no}", 8) for line_no in range(n_lines))


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "One"),
    (904, "two WORDS"),
    (905, "  Ünï cödé 😀 漢字 ▁mark\x00nul  \r\n\n\nend "),
    (None, lines("no id", 6)),
    (None, None),
    (906, lines("repeated row", 9)),
    (906, lines("repeated row", 9)),
    (907, lines("one id", 5)),
    (907, lines("two texts", 5)),
    (-3, lines("negative id", 4)),
    (2**62, lines("long", 3000)),
]


def documents(spark, rows, n_partitions: int = 3):
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(n_partitions)


def with_clashing_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS)
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to sorted tuples for order-independent comparison, preserving duplicates."""
    return sorted((tuple(row) for row in rows), key=repr)


def split_ascii_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()
