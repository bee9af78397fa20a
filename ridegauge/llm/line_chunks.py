"""Deduplicate runs of lines across the corpus using content-defined chunking. Runs entirely in the JVM."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.corpus import (
    document_key,
    let,
    join_on_document_key,
    with_struct_fields,
)

TWO_NON_BLANK_LINES_PATTERN = r"\S[^\S\n]*+\n\s*+\S"


def _rolling_hash(line_hashes: Column, end_index: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of the ``window`` lines ending at ``end_index``."""

    def rotate_hash(lag: int) -> Column:
        value = F.coalesce(F.get(line_hashes, end_index - lag), F.lit(0))
        return F.shiftleft(value, lag).bitwiseOR(F.shiftrightunsigned(value, 64 - lag))

    return reduce(Column.bitwiseXOR, map(rotate_hash, range(window)))


def split_line_chunks(text: Column, window: int = 2, divisor: int = 2) -> Column:
    """Split a text into chunks of whole lines. Joining the chunks with newlines restores the text.

    A line is a boundary candidate if its rolling hash is divisible by ``divisor``, and a chunk ends at the first line
    of each run of candidates. Boundaries therefore depend on the preceding few lines rather than their position, and
    only a single-line text yields a single-line chunk. The defaults give four lines per chunk on average.
    """

    def flag_candidates(hashes: Column) -> Column:
        return F.transform(
            hashes, lambda _, index: _rolling_hash(hashes, index, window) % divisor == 0
        )

    def find_chunk_starts(is_candidate: Column) -> Column:
        def is_chunk_start(index: Column) -> Column:
            is_interior = index.between(2, F.size(is_candidate) - 2)
            return (index == 0) | (
                is_interior
                & F.get(is_candidate, index - 1)
                & ~F.get(is_candidate, index - 2)
            )

        return F.filter(F.sequence(F.lit(0), F.size(is_candidate) - 1), is_chunk_start)

    def build_chunks(lines: Column) -> Column:
        def join_lines(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(lines, start + 1, F.coalesce(end, F.size(lines)) - start), "\n"
            )

        hashes = F.transform(lines, lambda line: F.xxhash64(line))
        return let(
            let(let(hashes, flag_candidates), find_chunk_starts),
            lambda starts: F.transform(
                starts, lambda start, index: join_lines(start, F.get(starts, index + 1))
            ),
        )

    return F.when(text.isNotNull(), let(F.split(text, "\n"), build_chunks))


def deduplicate_chunks(docs: DataFrame, window: int = 2, divisor: int = 2) -> DataFrame:
    """Keep only the first occurrence, by id and position, of every chunk with two or more non-blank lines.

    Chunks are grouped by both hash and content, so hash collisions never remove data, and copies of a frequent chunk
    are combined map-side before the shuffle. Rewrites ``text`` and adds ``n_chunks``, ``n_chunks_removed`` and
    ``n_bytes_removed``.

    A null text stays null with no chunks. Empty and single-line texts are unchanged; a text with every chunk removed
    becomes empty. Null ids sort first. Rows with the same id and text count as one document and get the same result.
    """
    if window < 1 or divisor < 2:
        raise ValueError("window must be at least 1 and divisor at least 2")
    text_chunks = split_line_chunks(F.col("text"), window, divisor)
    first_occurrences = (
        docs.select(document_key().alias("document"), "text")
        .select("document", F.posexplode(text_chunks).alias("number", "chunk"))
        .filter(F.col("chunk").rlike(TWO_NON_BLANK_LINES_PATTERN))
        .groupBy(F.xxhash64("chunk"), "chunk")
        .agg(F.min(F.struct("document", "number")).alias("first"))
        .groupBy("first.document")
        .agg(F.collect_list("first.number").alias("numbers"))
    )

    def rewrite_text(df: DataFrame, joined_fields) -> DataFrame:
        return with_struct_fields(
            df,
            let(
                text_chunks,
                lambda chunks: _rebuild_text(chunks, joined_fields["numbers"]),
            ),
        )

    return join_on_document_key(docs, first_occurrences, rewrite_text)


def _rebuild_text(chunks: Column, first_occurrence_indices: Column) -> Column:
    """Rebuild a text from its first-occurrence and exempt chunks, and return it with removal statistics."""
    exempt_indices = F.array_compact(
        F.transform(
            chunks,
            lambda chunk, index: F.when(
                ~chunk.rlike(TWO_NON_BLANK_LINES_PATTERN), index
            ),
        )
    )
    retained_indices = F.sort_array(
        F.concat(exempt_indices, F.coalesce(first_occurrence_indices, F.array()))
    )

    def long_or_zero(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)).cast("long")

    def build_result(retained_chunks: Column) -> Column:
        text = F.array_join(retained_chunks, "\n")
        return F.struct(
            text.alias("text"),
            long_or_zero(F.array_size(chunks)).alias("n_chunks"),
            long_or_zero(F.array_size(chunks) - F.array_size(retained_chunks)).alias(
                "n_chunks_removed"
            ),
            long_or_zero(F.octet_length("text") - F.octet_length(text)).alias(
                "n_bytes_removed"
            ),
        )

    return let(F.transform(retained_indices, lambda index: chunks[index]), build_result)
