"""A smoothed n-gram model restricted to one text block, represented as a weighted automaton with failure arcs.

A block is a sequence of token IDs that starts with ``END`` and has ``END`` after every text, so the end token of one
text also serves as the initial context of the next.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

END = 0
ROOT_STATE = 0
LANE_TOKENS = 256


class NGrams(NamedTuple):
    """The distinct n-grams of one length in a block, sorted by ``prefix`` and last ``word``.

    ``prefix`` and ``suffix`` are indices into the (n-1)-grams. ``ending_at`` holds the index of the n-gram that ends
    at each token, or -1 if there is none.
    """

    prefix: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    ending_at: np.ndarray


def extract_ngrams(tokens: np.ndarray, vocab_size: int, order: int) -> Iterator[NGrams]:
    """Yield the n-grams of each length from 1 to ``order``. N-grams never cross text boundaries."""
    ngrams = NGrams(
        np.zeros(vocab_size, np.int64),
        np.arange(vocab_size),
        np.zeros(vocab_size, np.int64),
        tokens,
    )
    yield ngrams
    for length in range(2, order + 1):
        ends = 1 + np.flatnonzero(
            (ngrams.ending_at[:-1] >= 0) & ((tokens[:-1] != END) | (length == 2))
        )
        codes, ngram_ids = np.unique(
            ngrams.ending_at[ends - 1] * vocab_size + tokens[ends], return_inverse=True
        )
        suffix = np.empty_like(codes)
        ending_at = np.full(len(tokens), -1)
        suffix[ngram_ids], ending_at[ends] = ngrams.ending_at[ends], ngram_ids
        ngrams = NGrams(*np.divmod(codes, vocab_size), suffix, ending_at)
        yield ngrams


class DirichletSmoothing(NamedTuple):
    """Dirichlet smoothing: P(w | h) = (c(hw) + m P(w | shorter h)) / (c(h) + m), with m = scale * c(h) ** growth.

    The prior mass m grows with a history's count, tracking its number of distinct continuations under Heaps' law.
    Unigrams use add-one smoothing, with one extra pseudocount for the unknown word.
    """

    scale: float = 40.0
    growth: float = 0.55

    def mass(self, history_counts: np.ndarray) -> np.ndarray:
        return self.scale * np.maximum(history_counts, 1) ** self.growth


class BackoffAutomaton:
    """An automaton with observed histories as states and observed n-grams as arcs. Failure arcs drop the oldest word."""

    def __init__(
        self,
        ngrams_by_order: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        total: int,
        smoothing: DirichletSmoothing,
    ):
        """``counts`` holds the corpus counts for ``ngrams_by_order``; ``total`` is the add-one denominator."""
        self.n_words = len(counts[0])
        self.history = len(ngrams_by_order) - 1
        arcs = []
        failure_arcs = [([ROOT_STATE], [0.0])]
        n_states = 1
        targets = np.array([ROOT_STATE])
        probability = None
        lower_order_counts = None
        for length, (ngrams, count) in enumerate(zip(ngrams_by_order, counts), start=1):
            sources = targets[ngrams.prefix]
            backoff_states = targets[ngrams.suffix]
            if length == 1:
                probability = (count + 1) / total
                has_arc = np.ones(len(count), bool)
            else:
                mass = smoothing.mass(lower_order_counts)[ngrams.prefix]
                history_counts = lower_order_counts[ngrams.prefix]
                count = np.where(history_counts > 0, count, 0)
                probability = (count + mass * probability[ngrams.suffix]) / (
                    history_counts + mass
                )
                has_arc = count > 0
            is_state = (
                (count > 0)
                & (length <= self.history)
                & ((ngrams.word != END) | (length == 1))
            )
            targets = np.where(
                is_state, n_states + np.cumsum(is_state) - 1, backoff_states
            )
            lower_order_counts = count
            n_states += np.count_nonzero(is_state)
            backoff_mass = smoothing.mass(count[is_state])
            failure_arcs.append(
                (
                    backoff_states[is_state],
                    np.log10(backoff_mass / (count[is_state] + backoff_mass)),
                )
            )
            labels = sources * self.n_words + ngrams.word
            arcs.append(
                (labels[has_arc], targets[has_arc], np.log10(probability[has_arc]))
            )
        self.arc_labels, self.arc_targets, self.arc_weights = map(
            np.concatenate, zip(*arcs)
        )
        self.failure_targets, self.failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one word, backing off until an arc matches, and return the summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            state = states[pending]
            label = state * self.n_words + words[pending]
            arc = np.searchsorted(self.arc_labels, label, side="right") - 1
            matched = self.arc_labels[arc] == label
            weights[pending] += np.where(
                matched, self.arc_weights[arc], self.failure_weights[state]
            )
            states[pending] = np.where(
                matched, self.arc_targets[arc], self.failure_targets[state]
            )
            pending = pending[~matched]
        return weights

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability, computed in one left-to-right traversal.

        The sequence is split into lanes that advance in lockstep. A state depends only on the last ``history``
        tokens, so each lane recovers its initial state by starting that many tokens early.
        """
        padded = np.concatenate(
            [np.full(self.history, END), tokens, np.full(LANE_TOKENS, END)]
        )
        lane_starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE)
        log_probs = [
            self.step(states, padded[lane_starts + offset])
            for offset in range(self.history + LANE_TOKENS)
        ]
        return np.column_stack(log_probs[self.history :]).ravel()[: len(tokens)]
