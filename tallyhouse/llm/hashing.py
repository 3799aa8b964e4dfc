"""64-bit hashing of the words and n-grams in a block of texts, deterministic across machines."""

import re

import numpy as np
import pyarrow as pa

from tallyhouse.llm.lists import Lists

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match `pattern`."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each hash with an integer into a new, order-sensitive hash."""
    return mix64(hashes * _FIRST + np.asarray(values).astype(np.uint64, copy=False))


def to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to floats in [0, 1)."""
    return (hashes >> 11).view(np.int64) * 2.0**-53


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span `data[start:end]`, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunks = Lists.counting((ends - starts + 7) >> 3)
    offsets = chunks.for_each_value(starts) + 8 * chunks.values
    excess_bits = 8 * np.maximum(offsets + 8 - chunks.for_each_value(ends), 0)
    chunk_hashes = mix64(uint64_view[offsets] << excess_bits.view(np.uint64))
    return combine_hashes(
        chunks.sums(combine_hashes(chunk_hashes, chunks.values)), ends - starts
    )


def word_spans(texts: Lists, alphabet: np.ndarray) -> tuple[Lists, np.ndarray]:
    """Return the start and end block offsets of each text's maximal runs of `alphabet` bytes."""
    in_word = alphabet.take(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Lists(starts, np.searchsorted(starts, texts.bounds)), ends


def hash_words(texts: pa.Array, alphabet: np.ndarray) -> Lists:
    """Tokenize each text and hash its words, lowercasing ASCII letters only."""
    data = Lists.of_bytes(texts)
    starts, ends = word_spans(data, alphabet)
    return starts.holding(hash_spans(LOWER_CASE.take(data.values), starts.values, ends))


def shingles(words: Lists, ngram_size: int) -> Lists:
    """Hash each text's word n-grams. A non-empty text shorter than `ngram_size` yields one."""
    positions = words.positions()
    remaining = words.for_each_value(words.sizes()) - positions
    hashes = words.values.copy()
    for offset in range(1, ngram_size):
        hashes *= _FIRST
        hashes[:-offset] += words.values[offset:] * (remaining[:-offset] > offset)
    return words.holding(mix64(hashes)).where(
        (remaining >= ngram_size) | (positions == 0)
    )


def lookup_sorted(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in `sorted_hashes`, or -1 if not found."""
    if not len(sorted_hashes):
        return np.full(len(hashes), -1)
    indices = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[indices] == hashes, indices, -1)
