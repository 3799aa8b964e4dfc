"""Cheap, overlapping, noisy labelling functions that vote on training document quality."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.hashing import (
    LETTER_OR_DIGIT,
    NOT_SPACE,
    byte_class,
    hash_spans,
    hash_words,
    shingles,
    word_spans,
)
from tallyhouse.llm.lists import TRUNCATED_HASH_MASK, Lists

GOOD, ABSTAIN, BAD = 1, 0, -1

# Character class bit flags. All non-ASCII characters count as lowercase letters.
LOWER, UPPER, DIGIT, PUNCTUATION, EXCLAMATION, SYMBOL = (1 << bit for bit in range(6))
_CHAR_CLASSES = np.select(
    list(
        map(
            byte_class,
            [rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]", rb"[-.,;:?'\"()]", rb"!"],
        )
    ),
    [LOWER, UPPER, DIGIT, PUNCTUATION, EXCLAMATION],
    NOT_SPACE * SYMBOL,
).astype(np.uint8)

# Common English insults.
INSULTS = """bastard brainless clown cretin disgusting dumb filthy idiot imbecile jerk loser moron
    pathetic scum stupid trash vermin worthless"""


class WordStats:
    """Statistics on whitespace-delimited words in a block of texts, for labellers and features.

    Arrays have one entry per word. `terms` are the lowercased words without punctuation.
    """

    def __init__(self, texts: pa.Array):
        data = Lists.of_bytes(texts)
        starts, ends = word_spans(data, NOT_SPACE)
        char_classes = _CHAR_CLASSES.take(data.values)
        self.words = starts.holding(hash_spans(data.values, starts.values, ends))
        self.terms = hash_words(texts, LETTER_OR_DIGIT)
        self.lengths = ends - starts.values
        self.kinds = np.bitwise_or.reduceat(char_classes, starts.values)
        self.last_kinds = char_classes[ends - 1]
        self.follows = self.words.positions() > 0
        self.stutters = self.follows & (
            self.words.values == np.roll(self.words.values, 1)
        )
        self.phrases, self.phrase_counts = shingles(self.words, 3).tally()

    def has(self, class_mask: int) -> np.ndarray:
        """Return whether each word contains a byte from any character class in `class_mask`."""
        return self.kinds & class_mask > 0

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words for which `mask` is true."""
        return self.words.sums(mask) / np.maximum(self.words.sizes(), 1)


@dataclass(frozen=True)
class Labeller:
    """A labelling function that applies thresholds to a text's `fault` score.

    It votes GOOD if the score is at most `good_up_to` and BAD if it exceeds `bad_above`. It
    abstains in between, and on texts with fewer than `min_words` words.
    """

    name: str
    fault: Callable[[WordStats], np.ndarray]
    good_up_to: float
    bad_above: float
    min_words: int = 1

    def votes(self, wording: WordStats) -> np.ndarray:
        """Return the vote for each text in a block."""
        scores = self.fault(wording)
        too_short = wording.words.sizes() < self.min_words
        conditions = [too_short, scores > self.bad_above, scores <= self.good_up_to]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN).astype(np.int8)


def _make_vocabulary_ratio(vocabulary: np.ndarray) -> Callable[[WordStats], np.ndarray]:
    def vocabulary_ratio(wording: WordStats) -> np.ndarray:
        terms = wording.terms
        in_vocab = np.asarray(
            pc.is_in(terms.values & TRUNCATED_HASH_MASK, pa.array(vocabulary))
        )
        return terms.sums(in_vocab) / np.maximum(terms.sizes(), 1)

    return vocabulary_ratio


def _repeated_phrase_ratio(wording: WordStats) -> np.ndarray:
    return 1 - wording.phrases.sizes() / np.maximum(
        wording.phrases.sums(wording.phrase_counts), 1
    )


def _non_prose_ratio(wording: WordStats) -> np.ndarray:
    return wording.share(
        ~wording.has(LOWER) | wording.has(SYMBOL | EXCLAMATION) | wording.stutters
    )


def _non_function_word_ratio(wording: WordStats) -> np.ndarray:
    is_function_word = (
        (wording.kinds == LOWER) & (wording.lengths <= 4) & ~wording.stutters
    )
    return wording.share(~is_function_word)


QUALITY_LABELLERS = (
    Labeller("symbols", lambda w: w.share(w.has(SYMBOL)), 0.05, 0.25),
    Labeller("no_letters", lambda w: w.share(~w.has(LOWER | UPPER)), 0.1, 0.35),
    Labeller("capitals", lambda w: w.share(w.has(UPPER) & ~w.has(LOWER)), 0.2, 0.5, 2),
    Labeller(
        "odd_endings", lambda w: w.share(w.last_kinds >= EXCLAMATION), 0.05, 0.25, 2
    ),
    Labeller("stutters", lambda w: w.share(w.stutters), 0.05, 0.3, 4),
    Labeller("repeated_phrases", _repeated_phrase_ratio, 0.1, 0.4, 8),
    Labeller("unlike_prose", _non_prose_ratio, 0.2, 0.35, 2),
    Labeller("no_function_words", _non_function_word_ratio, 0.85, 0.95, 30),
)


def build_civility_labellers(extra_terms: Sequence[int] = ()) -> tuple[Labeller, ...]:
    """Build labellers that flag `INSULTS` and `extra_terms` (hashes from `find_flagged_terms`).

    Two of them use half of the vocabulary each, so an isolated word triggers only one of the two.
    """
    insults, _ = hash_words(pa.array([INSULTS]), LETTER_OR_DIGIT).tally()
    vocabulary = np.union1d(insults.values, np.asarray(extra_terms, np.uint64))
    return (
        Labeller("some_abuse", _make_vocabulary_ratio(vocabulary[::2]), 0.0, 0.001),
        Labeller("other_abuse", _make_vocabulary_ratio(vocabulary[1::2]), 0.0, 0.001),
        Labeller("dense_abuse", _make_vocabulary_ratio(vocabulary), 0.002, 0.005),
    )
