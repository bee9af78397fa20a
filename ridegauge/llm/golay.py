"""Fuzzy hashing with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. If two words differ by one bit,
each is within distance 4 of the other's nearest codeword, and at most six codewords are that close. A word's nearby
codewords therefore include the nearest codeword of every word at distance 1.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
MAX_NEARBY_CODEWORDS = 6
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial. Codewords have a syndrome of zero."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + CHECK_BITS)) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, ordered by Hamming weight and padded with -1."""
    error_patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    table = np.full((1 << CHECK_BITS, MAX_NEARBY_CODEWORDS), -1)
    next_slot = [0] * len(table)
    for pattern, syndrome in zip(
        error_patterns, compute_syndromes(np.array(error_patterns)).tolist()
    ):
        table[syndrome, next_slot[syndrome]] = pattern
        next_slot[syndrome] += 1
    return table


def find_nearby_codewords(words: np.ndarray, syndrome_table: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords within distance 4 of each word, nearest first and padded with -1."""
    errors = syndrome_table[compute_syndromes(words)]
    return np.where(errors >= 0, (words[:, None] ^ errors) >> CHECK_BITS, -1)
