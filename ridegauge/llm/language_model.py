"""Score documents with a distributed n-gram model of the corpus, which need not fit on a single machine.

Texts are tokenised once, into blocks. Each block sends its distinct n-grams and their training counts to the shards
that own them; the shards sum the counts and respond in request order. Each block then has the subset of the model its
texts need, and evaluates it as an automaton. A frequent n-gram is therefore shuffled once per block, and nothing is
broadcast. With very many blocks, intermediate relays merge their requests to limit the fan-in of each task. Requests
dominate the shuffle, so they are processed one n-gram length at a time and their shuffle files are deleted afterwards.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ridegauge.frames import union_by_name
from ridegauge.llm.backoff import (
    END,
    BackoffAutomaton,
    NGrams,
    DirichletSmoothing,
    extract_ngrams,
)
from ridegauge.llm.batches import (
    to_binary_array,
    block_slices,
    to_byte_buffer,
    lengths_to_offsets,
    split_words,
)
from ridegauge.llm.corpus import text_or_empty
from ridegauge.llm.varints import pack_varints, unpack_varints
from ridegauge.session import checkpoint, checkpoint_and_clean_shuffles

BLOCK_BYTES = 8 << 20
TOKENS_PER_SHARD = 1_000_000
# Approximate maximum number of blocks or relays whose requests for a shard are handled by one task.
MAX_FAN_IN = 250_000
# Within a shard, words are keyed by eight bytes of their hash and longer n-grams by five.
WORD_KEY_BYTES, GRAM_KEY_BYTES = 8, 5

_BLOCK_SCHEMA = "doc_ids array<long>, training array<boolean>, tokens binary, word_hashes binary, n_tokens long"
_COUNT_REQUEST_SCHEMA = (
    "block long, length long, shard long, keys binary, counts binary"
)
_COUNT_RESPONSE_SCHEMA = (
    "block long, length long, shard long, counts binary, n_seen long, n_distinct long"
)
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = MAX_FAN_IN,
) -> DataFrame:
    """Train on all rows where ``training`` is true, and return one row of scores per input row.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. ``score`` is the log10
    probability of the whole text under the model of the given ``order``, and ``base_score`` is the same under an
    add-one unigram model. Also returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training)
    and ``train_tokens``. No n-grams are pruned, but about one in a million multi-word n-grams has a key collision and
    shares its count with another. ``block_bytes`` and ``fan_in`` bound the memory used per task.

    A null or empty text has only the end token. Rows where ``training`` is null are held out; without training rows
    every score is 0. Duplicate rows are each counted, and ids do not affect the scores.
    """
    if order < 1 or fan_in < 2:
        raise ValueError("order must be at least 1 and fan_in at least 2")
    is_training = F.coalesce(training, F.lit(False)).alias("training")
    input_df = docs.select(
        F.col("doc_id").cast("long"), is_training, text_or_empty().alias("text")
    )
    encoded_df = input_df.mapInArrow(
        lambda batches: _encode_blocks(batches, block_bytes), _BLOCK_SCHEMA
    )
    blocks = checkpoint(encoded_df.withColumn("block", F.monotonically_increasing_id()))
    n_blocks, n_tokens = (
        total or 0 for total in blocks.agg(F.count("*"), F.sum("n_tokens")).first()
    )
    n_shards = max(
        n_tokens // TOKENS_PER_SHARD + 1,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def fetch_counts(length: int) -> DataFrame:
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield _build_count_requests(
                        batch.slice(row_index, 1).to_pylist()[0], length, n_shards
                    )

        return _resolve_count_requests(
            blocks.mapInArrow(build_requests, _COUNT_REQUEST_SCHEMA), n_blocks, fan_in
        )

    # The longest n-grams produce the largest requests, so process them first, while the fewest responses are stored.
    responses_by_length = {
        length: fetch_counts(length) for length in range(order, 0, -1)
    }
    responses = union_by_name(*responses_by_length.values())
    totals = responses_by_length[1].agg(F.sum("n_seen"), F.sum("n_distinct")).first()
    train_tokens, vocab_size = (total or 0 for total in totals)

    def score(block: pa.Table, replies: pa.Table) -> pa.Table:
        return _score_block(
            block.to_pylist()[0],
            replies,
            order,
            n_shards,
            train_tokens + vocab_size + 1,
            smoothing,
        )

    scores = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score, _SCORES_SCHEMA)
    )
    return scores.withColumn("train_tokens", F.lit(train_tokens).cast("long")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of token ids and word hashes per block. Frequent words get lower ids to keep varints short."""
    for rows in (
        batch[block_slice]
        for batch in batches
        for block_slice in block_slices(batch["text"], block_bytes)
    ):
        words, n_words = split_words(pc.ascii_lower(rows["text"]))
        encoded = pc.dictionary_encode(words.cast(pa.binary()))
        indices = encoded.indices.to_numpy()
        frequency_order = np.argsort(-np.bincount(indices), kind="stable")
        tokens = np.insert(
            (np.argsort(frequency_order) + 1)[indices], lengths_to_offsets(n_words), END
        )
        hashes = np.fromiter(
            map(
                xxh3_64_intdigest,
                [b"", *encoded.dictionary.take(frequency_order).to_pylist()],
            ),
            "<u8",
        )
        block = {
            "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
            "training": pa.ListArray.from_arrays([0, len(rows)], rows["training"]),
            "tokens": [pack_varints(tokens)[0].tobytes()],
            "word_hashes": [hashes.tobytes()],
            "n_tokens": [len(tokens) - 1],
        }
        yield pa.record_batch(block)


def _decode_block_tokens(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's token ids and the token count of each text."""
    tokens = unpack_varints(np.frombuffer(block["tokens"], np.uint8))
    return tokens, np.diff(np.flatnonzero(tokens == END))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _shard_ngrams(
    block: dict, tokens: np.ndarray, order: int, n_shards: int
) -> Iterator[tuple[NGrams, np.ndarray, np.ndarray]]:
    """Yield a block's n-grams, their hashes and their shard ids for each n-gram length."""
    hashes = word_hashes = np.frombuffer(block["word_hashes"], "<u8")
    for length, ngrams in enumerate(
        extract_ngrams(tokens, len(word_hashes), order), start=1
    ):
        if length > 1:
            hashes = _splitmix64(
                _splitmix64(hashes)[ngrams.prefix] + word_hashes[ngrams.word]
            )
        yield ngrams, hashes, ((hashes >> 32) * n_shards >> 32).astype(
            np.min_scalar_type(n_shards)
        )


def _pack_keys(hashes: np.ndarray, width: int) -> np.ndarray:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :width].ravel()


def _build_count_requests(block: dict, length: int, n_shards: int) -> pa.RecordBatch:
    """Build one request per shard with the keys and training counts of the block's n-grams of the given length."""
    tokens, n_tokens = _decode_block_tokens(block)
    training_positions = 1 + np.flatnonzero(np.repeat(block["training"], n_tokens))
    *_, (ngrams, hashes, shards) = _shard_ngrams(block, tokens, length, n_shards)
    shard_order = np.argsort(shards, kind="stable")
    width = WORD_KEY_BYTES if length == 1 else GRAM_KEY_BYTES
    counts = np.bincount(
        ngrams.ending_at[training_positions] + 1, minlength=len(hashes) + 1
    )[1:]
    target_shards, keys_per_shard = np.unique(shards[shard_order], return_counts=True)
    packed, count_offsets = pack_varints(counts[shard_order])
    requests = {
        "block": np.full(len(target_shards), block["block"]),
        "length": np.full(len(target_shards), length),
        "shard": target_shards.astype(np.int64),
        "keys": to_binary_array(
            _pack_keys(hashes[shard_order], width),
            lengths_to_offsets(keys_per_shard) * width,
        ),
        "counts": to_binary_array(
            packed, count_offsets[lengths_to_offsets(keys_per_shard)]
        ),
    }
    return pa.record_batch(requests)


def _resolve_count_requests(
    questions: DataFrame, n_requesters: int, fan_in: int
) -> DataFrame:
    """Return checkpointed corpus-wide counts for every request in ``questions``.

    Every block queries the shard that owns a frequent word. With more than ``fan_in`` requesters, requests are
    therefore hash-partitioned across relays. Each relay merges its requests as if they came from a single block and
    fans the response back out. This tree aggregation does not change the counts.
    """
    if n_requesters <= fan_in:
        return checkpoint_and_clean_shuffles(
            questions.groupBy("length", "shard").applyInArrow(
                _build_shard_responses, _COUNT_RESPONSE_SCHEMA
            )
        )
    n_relays = -(-n_requesters // fan_in)
    routed_requests = checkpoint(
        questions.withColumn("relay", F.pmod(F.xxhash64("block"), F.lit(n_relays)))
    )
    relay_groups = routed_requests.groupBy("length", "shard", "relay")
    responses = _resolve_count_requests(
        relay_groups.applyInArrow(_merge_relay_requests, _COUNT_REQUEST_SCHEMA),
        n_relays,
        fan_in,
    )
    cogrouped = relay_groups.cogroup(responses.groupBy("length", "shard", "block"))
    return checkpoint_and_clean_shuffles(
        cogrouped.applyInArrow(_fan_out_relay_responses, _COUNT_RESPONSE_SCHEMA)
    )


class _KeyCounts(NamedTuple):
    """The distinct ``keys`` (``width`` bytes each) in a group of requests to one shard, and their summed ``counts``.

    ``asked`` holds the index into ``keys`` of every requested key, and ``offsets`` marks the request boundaries in it.
    """

    width: int
    keys: np.ndarray
    counts: np.ndarray
    asked: np.ndarray
    offsets: np.ndarray


def _aggregate_counts(questions: pa.Table) -> _KeyCounts:
    width = WORD_KEY_BYTES if questions["length"][0].as_py() == 1 else GRAM_KEY_BYTES
    key_bytes, key_offsets = to_byte_buffer(questions["keys"].combine_chunks())
    encoded = pc.dictionary_encode(
        np.pad(key_bytes.reshape(-1, width), [(0, 0), (0, 8 - width)])
        .view("<u8")
        .ravel()
    )
    key_indices = encoded.indices.to_numpy()
    counts = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(
        counts,
        key_indices,
        unpack_varints(to_byte_buffer(questions["counts"].combine_chunks())[0]),
    )
    return _KeyCounts(
        width, encoded.dictionary.to_numpy(), counts, key_indices, key_offsets // width
    )


def _build_count_responses(
    questions: pa.Table, key_counts: _KeyCounts, n_seen: int, n_distinct: int
) -> pa.Table:
    """Build one response per request from the aggregated counts. Only the first row includes the shard totals."""
    packed, offsets = pack_varints(key_counts.counts[key_counts.asked])
    is_first = np.arange(len(questions)) == 0
    return pa.table(
        {
            **{name: questions[name] for name in ("block", "length", "shard")},
            "counts": to_binary_array(packed, offsets[key_counts.offsets]),
            "n_seen": is_first * n_seen,
            "n_distinct": is_first * n_distinct,
        }
    )


def _build_shard_responses(questions: pa.Table) -> pa.Table:
    key_counts = _aggregate_counts(questions)
    return _build_count_responses(
        questions,
        key_counts,
        key_counts.counts.sum(),
        np.count_nonzero(key_counts.counts),
    )


def _merge_relay_requests(questions: pa.Table) -> pa.Table:
    """Merge a relay's requests into one. Keys are sorted so the response lines up regardless of input order."""
    key_counts = _aggregate_counts(questions)
    first_request = questions.slice(0, 1)
    key_order = np.argsort(key_counts.keys)
    return pa.table(
        {
            "block": first_request["relay"],
            **{name: first_request[name] for name in ("length", "shard")},
            "keys": [
                _pack_keys(key_counts.keys[key_order], key_counts.width).tobytes()
            ],
            "counts": [pack_varints(key_counts.counts[key_order])[0].tobytes()],
        }
    )


def _fan_out_relay_responses(questions: pa.Table, replies: pa.Table) -> pa.Table:
    key_counts, (response,) = _aggregate_counts(questions), replies.to_pylist()
    key_counts.counts[np.argsort(key_counts.keys)] = unpack_varints(
        np.frombuffer(response["counts"], np.uint8)
    )
    return _build_count_responses(
        questions, key_counts, response["n_seen"], response["n_distinct"]
    )


def _score_block(
    block: dict,
    responses: pa.Table,
    order: int,
    n_shards: int,
    unigram_total: int,
    smoothing: DirichletSmoothing,
) -> pa.Table:
    tokens, n_tokens = _decode_block_tokens(block)
    sorted_responses = responses.sort_by(
        [("length", "ascending"), ("shard", "ascending")]
    )
    remaining_counts = unpack_varints(
        to_byte_buffer(sorted_responses["counts"].combine_chunks())[0]
    )
    levels, counts = [], []
    for ngrams, _, shards in _shard_ngrams(block, tokens, order, n_shards):
        levels.append(ngrams)
        counts.append(np.empty(len(shards), np.int64))
        counts[-1][np.argsort(shards, kind="stable")], remaining_counts = np.split(
            remaining_counts, [len(shards)]
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[1:], lengths_to_offsets(n_tokens)[:-1])

    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "held_out": ~np.array(block["training"]),
            "n_tokens": n_tokens,
            "n_known": sum_per_text(np.sign(counts[0])[tokens]),
            "base_score": sum_per_text(
                np.log10((counts[0] + 1) / unigram_total)[tokens]
            ),
            "score": sum_per_text(
                BackoffAutomaton(
                    levels, counts, unigram_total, smoothing
                ).log_probabilities(tokens)
            ),
        }
    )
